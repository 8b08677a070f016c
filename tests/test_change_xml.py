"""Tests for decoding and validating change XML. All documents are synthetic, and many are intentionally invalid."""

import random
from collections import Counter

import pytest
from poiledger.reports.feed import (
    change_file_validation,
    change_node_decode,
    skipped_element_census,
)
from poiledger.session import using_settings
from poiledger.sources.change_xml import decode_nodes
from tests.support import brute_force, golden
from tests.support.archives import START, write_archive
from tests.support.files import change_xml, node_xml
from tests.support.frames import assert_rows_equal, create_df

NODE = node_xml(1)
VALID_XML = change_xml(NODE)


def make_xml_with_children(children: str) -> str:
    return change_xml(node_xml(1, {}).replace("</node>", f"{children}</node>"))


DOCUMENTS_BY_STATUS = {
    "ok": {
        "golden": golden.CHANGE_XML,
        "no blocks": "<osmChange/>",
        "empty blocks": "<osmChange><create/><modify> </modify><create></create></osmChange>",
        "empty block first": f"<osmChange><create/><create>{NODE}</create><create/></osmChange>",
        "other root": f"<changes><create>{NODE}</create></changes>",
        "default namespace": VALID_XML.replace(
            "<osmChange>", '<osmChange xmlns="urn:example">'
        ),
        "prefixes": VALID_XML.replace("<", "<m:")
        .replace("<m:/", "</m:")
        .replace(">", ' xmlns:m="urn:example">', 1),
        "single quotes": VALID_XML.replace('"', "'"),
        "byte order mark": f'\ufeff<?xml version="1.0"?>{VALID_XML}',
        "declared encoding": f'<?xml version="1.0" encoding="ISO-8859-1"?>{change_xml(node_xml(1, {"shop": "ü"}))}',
        "asides": f"<!-- before --><?note x?>\r\n{VALID_XML}\r\n<!-- </osmChange> --><?note y?>\n",
        "node in a comment": change_xml(f"<!-- {NODE} -->", NODE),
        "instruction in a block": change_xml("<?note x?>", NODE, "<?note y?>"),
        "text in a block": change_xml("words", NODE, "<![CDATA[</osmChange>]]>", NODE),
        "only text in a block": f"<osmChange><create>words</create><create>{NODE}</create></osmChange>",
        "text in the root": f"<osmChange>words<create>{NODE}</create>more</osmChange>",
        "text in a node": make_xml_with_children(
            'words<tag k="shop" v="x">more</tag><tag k="name" v="y"> </tag>'
        ),
        "only text in a node": make_xml_with_children("words"),
        "unknown children": make_xml_with_children(
            '<note><tag k="shop"/></note><tag k="shop" v="x"><why/></tag>'
        ),
        "block attributes": VALID_XML.replace("<create>", '<create if-unused="true">'),
        "node outside blocks": f"<osmChange><node/><bounds><node/></bounds><create>{NODE}</create></osmChange>",
        "root child named corrupt": f"<osmChange><corrupt>yes</corrupt><create>{NODE}</create></osmChange>",
        "incomplete way": change_xml(
            '<way><nd/><tag k="shop"/></way><relation/>', NODE
        ),
        "references": make_xml_with_children(
            '<tag k="sh&#111;p" v="&lt;&#x1F968;&#10;&amp;"/>'
        ),
        "blank values": change_xml(
            node_xml(" 1 ", {"": "", " ": " ", "a": "null"}, lon="", lat="NaN")
        ),
        "prefixed attribute last": VALID_XML.replace(
            " version=", ' xmlns:x="urn:example" x:id="9" x:lon="9" version='
        ),
        "prefixed attribute first": VALID_XML.replace(
            "<node ", '<node xmlns:id="urn:example" id:id = "9" '
        ),
        "capitals in a block's name": f"<osmChange><Create><node/></Create><create>{NODE}</create></osmChange>",
        "capitals in other names": change_xml(
            '<NODE/><Way ID="1"/>', NODE.replace("<tag ", '<Tag/><tag K="x" ')
        ),
        "markup in a value": make_xml_with_children(
            """<tag k="shop" v='a X:id="9" &lt;B>'/><!-- <A--><![CDATA[<B]]>"""
        ),
        "latitude out of range": change_xml(
            node_xml(-1, lat="95.5", timestamp="2024-02-29T23:59:59.123456789Z")
        ),
    },
    "malformed": {
        "empty": "",
        "blank": " \n",
        "no xml": "503 Service Unavailable",
        "only a declaration": '<?xml version="1.0"?>',
        "cut in a tag": VALID_XML[:60],
        "cut before the end": VALID_XML.removesuffix("</osmChange>"),
        "two roots": VALID_XML + VALID_XML,
        "text after the root": VALID_XML + "x",
        "late declaration": f' <?xml version="1.0"?>{VALID_XML}',
        "crossed tags": f"<osmChange><create>{NODE}</modify></osmChange>",
        "end tag in other case": f"<osmChange><Create>{NODE}</create></osmChange>",
        "bare ampersand": make_xml_with_children('<tag k="shop" v="A & B"/>'),
        "unknown entity": make_xml_with_children('<tag k="shop" v="&nbsp;"/>'),
        "repeated attribute": make_xml_with_children('<tag k="shop" k="name" v=""/>'),
        "control character": make_xml_with_children('<tag k="shop" v="\x01"/>'),
        "damaged way": change_xml(NODE, '<way id="1><nd/></way>'),
    },
    "missing_attribute": {
        **{
            f"no {name}": change_xml(NODE, node_xml(2, {}, **{name: None}))
            for name in brute_force.ATTRIBUTES
        },
        **{
            f"only {name}": VALID_XML.replace(" id=", f" {name}=")
            for name in ("xml:id", "ID")
        },
        "child in place of an attribute": change_xml(
            node_xml(None).replace("</node>", "<_id>1</_id></node>")
        ),
        "bare node": change_xml(NODE, "<node/>"),
        "only a bare node": change_xml("<node/>"),
        "bare node with text": change_xml("<node>words</node>", NODE),
        "tag without a value": make_xml_with_children('<tag k="shop"/>'),
        "tag without a key": make_xml_with_children('<tag v="x"/>'),
        "bare tag": make_xml_with_children("<tag/>"),
        "beside a bad value": change_xml(
            node_xml(1, lon="east"), node_xml(2, lat=None)
        ),
    },
    "bad_value": {
        "word": change_xml(node_xml(1, lon="east")),
        "empty number": change_xml(node_xml(1, changeset="")),
        "padded number": change_xml(node_xml(" 1")),
        "fraction": change_xml(node_xml(1, version="1.0")),
        "too large": change_xml(node_xml(2**63)),
        "bare date": change_xml(node_xml(1, timestamp="2024-09-01")),
        "no such day": change_xml(node_xml(1, timestamp="2023-02-29T00:00:00Z")),
    },
}
DOCUMENTS = {
    case: text for cases in DOCUMENTS_BY_STATUS.values() for case, text in cases.items()
}


def make_files_df(spark, xml_by_path):
    return create_df(spark, xml_by_path.items(), "file_path string, xml_text string")


def parse_expected_raw_nodes(xml_by_path):
    for path, text in xml_by_path.items():
        counts = Counter()
        for node in brute_force.parse_nodes(text):
            counts[node.action] += 1
            attributes = map(node.attributes.get, brute_force.ATTRIBUTES)
            yield path, node.action, counts[node.action], *attributes, [
                {"k": k, "v": v} for k, v in node.entries
            ]


@pytest.fixture(params=["sample", "odd", "cases"])
def feed_dir(request, tmp_path):
    if request.param != "cases":
        return request.getfixturevalue(f"{request.param}_dir")
    files = [(case, "inbox", START, text) for case, text in DOCUMENTS.items()]
    return write_archive(
        tmp_path, change_files=files, poi_amenities=[("bank",), ("school",)]
    )


@pytest.mark.parametrize("case_sensitive", ["false", "true"])
def test_nodes_and_ordered_tags_match_reference_parser(spark, case_sensitive):
    with using_settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        assert_rows_equal(
            decode_nodes(make_files_df(spark, DOCUMENTS)),
            parse_expected_raw_nodes(DOCUMENTS),
        )


def test_decodes_all_nodes_in_large_single_line_file(spark):
    text = change_xml(
        *(node_xml(node_id) + "<!-- note -->" for node_id in range(20_000))
    )
    assert decode_nodes(make_files_df(spark, {"large": text})).count() == 20_000


def test_validation_report(spark, feed_dir):
    amenities = brute_force.load_amenities(feed_dir)
    expected = []
    for path, text in brute_force.load_change_texts(feed_dir).items():
        status = brute_force.verdict(text, amenities)
        expected.append(
            (
                path,
                status,
                None if status == "malformed" else len(brute_force.parse_nodes(text)),
            )
        )
    assert_rows_equal(change_file_validation(spark, feed_dir), expected)


def test_decoded_nodes_are_stored_with_their_tags(spark, data_dir, tmp_path):
    expected = list(parse_expected_raw_nodes(brute_force.load_change_texts(data_dir)))
    report_df = change_node_decode(spark, data_dir, f"{tmp_path}/nodes")
    assert_rows_equal(report_df, [(*node[:-1], len(node[-1])) for node in expected])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/nodes"), expected)


def test_counts_elements_by_action_and_type(spark, feed_dir):
    amenities = brute_force.load_amenities(feed_dir)
    element_counts = Counter()
    poi_counts = Counter()
    file_counts = Counter()
    for text in brute_force.load_change_texts(feed_dir).values():
        elements = brute_force.parse_elements(text) or []
        element_counts.update(element[:2] for element in elements)
        poi_counts.update(
            element[:2]
            for element in elements
            if brute_force.is_poi(element.tags, amenities)
        )
        file_counts.update({element[:2] for element in elements})
    expected = [
        (*group, element_counts[group], poi_counts[group], file_counts[group])
        for group in element_counts
    ]
    assert_rows_equal(skipped_element_census(spark, feed_dir), expected)
