"""CLI entry point for ``python -m poiledger``; also the application file for ``spark-submit``."""

import logging
import sys

from poiledger.cli import main


def run() -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("poiledger").setLevel(logging.INFO)
    sys.exit(main())


if __name__ == "__main__":
    run()
