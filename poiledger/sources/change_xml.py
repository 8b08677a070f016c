"""Parse osmChange XML from a string column with Spark's built-in XML parser.

A document's root contains any number of ``create``, ``modify`` and ``delete`` blocks in any order.
Blocks contain nodes, ways and relations, which in turn contain tags. Elements match by their exact local
name and attributes by their exact name. Attributes remain strings here, because an invalid number only
matters on nodes that pass downstream filtering.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIONS = ("create", "modify", "delete")
ELEMENT_TYPES = ("node", "way", "relation")
NODE_ATTRIBUTES = ("id", "version", "changeset", "timestamp", "lon", "lat")
CHILD_ATTRIBUTES = {
    "nd": ("ref",),
    "member": ("type", "ref", "role"),
    "tag": ("k", "v"),
}

XML_OPTIONS = {
    # Element names cannot start with this prefix, so they never collide with attribute names.
    "attributePrefix": "@",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "corrupt",
}

# Spark stops reading at the root's end tag, so it would accept two concatenated files and silently drop
# the second. This pattern allows only whitespace, comments and processing instructions after the root.
_XML_MISC = r"(?:[ \t\r\n]++|<!--(?:[^-]++|-(?!-))*+-->|<\?(?!(?i:xml)[\s?]).*?\?>)*+"
_PROLOG = rf"\uFEFF?(?:<\?xml\s.*?\?>)?+{_XML_MISC}(?:<!DOCTYPE[^>]*+>{_XML_MISC})?+"
_START_TAG = r"""<([^\s/>]++)(?:[^"'/>]++|"[^"]*+"|'[^']*+')*+"""
_CONTENT = r"(?:<(?![!?]|/\1\s*>)[^<]*|[^<]+|<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>)*+"
SINGLE_ROOT = rf"(?s)\A{_PROLOG}{_START_TAG}(?:/>|>{_CONTENT}</\1\s*>){_XML_MISC}\z"

# Spark ignores attribute prefixes and, unless the session is configured otherwise, the case of names. All
# relevant names are lowercase, so this pattern matches the others, which are renamed to avoid collisions. It
# scans each tag one attribute at a time, so it never matches inside a value.
_NAME = r"""[^\s<>/="'!?\]]++(?<!--)"""
_VALUE = r"""\s*+=\s*+(?:"[^"<]*+"|'[^'<]*+')"""
_OTHER_ELEMENT = rf"</?+(?!(?:[^\s<>/:]++:)?+[a-z]++[\s/>]){_NAME}"
_OTHER_ATTRIBUTE = (
    rf"(?:<{_NAME}|\G(?!\A)(?:{_VALUE})?+)(?:\s++[a-z]++{_VALUE})*+\s++{_NAME}(?=\s*+=)"
)
OTHER_NAME = f"{_OTHER_ELEMENT}|{_OTHER_ATTRIBUTE}"


def decode_files(files: DataFrame, with_elements: bool = False) -> DataFrame:
    """Replace ``xml_text`` with ``nodes``, an array of all nodes in action blocks, or null if malformed.

    Each node has ``datatype`` (its block's name), ``node_no`` (its 1-based position among the file's
    nodes of that datatype), a ``raw_<name>`` for each attribute, and ``tags``.

    ``with_elements`` adds ``elements``: all nodes, ways and relations, each with ``element_type``,
    ``datatype``, the raw attributes, and its children as ``nds``, ``members`` and ``tags``.
    """

    def extract_nodes(action: str) -> Column:
        return F.transform(
            _elements_for_action(action, "node"),
            lambda node, index: F.struct(
                F.lit(action).alias("datatype"),
                (index + 1).alias("node_no"),
                *_raw_attribute_columns(node),
                _children(node, "tag"),
            ),
        )

    def extract_elements(action: str, element_type: str) -> Column:
        return F.transform(
            _elements_for_action(action, element_type),
            lambda element: F.struct(
                F.lit(element_type).alias("element_type"),
                F.lit(action).alias("datatype"),
                *_raw_attribute_columns(element),
                *(_children(element, name) for name in CHILD_ATTRIBUTES),
            ),
        )

    if with_elements:
        elements = F.concat(
            *(
                extract_elements(action, element_type)
                for action in ACTIONS
                for element_type in ELEMENT_TYPES
            )
        )
        documents = _parse(
            files, ELEMENT_TYPES, NODE_ATTRIBUTES, CHILD_ATTRIBUTES
        ).withColumn("elements", elements)
    else:
        documents = _parse(files, ["node"], NODE_ATTRIBUTES)
    nodes = F.when(
        F.col("document").isNotNull(), F.concat(*map(extract_nodes, ACTIONS))
    )
    return documents.withColumn("nodes", with_optimizer_barrier(nodes)).drop("document")


def decode_nodes(files: DataFrame) -> DataFrame:
    """Return one row per node in the action blocks of each well-formed file, keeping the file's other columns."""
    return decode_files(files).select("*", F.inline("nodes")).drop("nodes")


def decode_elements(files: DataFrame) -> DataFrame:
    """Return one row for each combination of file, ``datatype`` and ``element_type`` in the input.

    ``tag_lists`` contains one array of tags per element in the group.
    """
    groups = [
        F.struct(
            F.lit(action).alias("datatype"),
            F.lit(element_type).alias("element_type"),
            F.transform(
                _elements_for_action(action, element_type),
                lambda element: _children(element, "tag"),
            ).alias("tag_lists"),
        )
        for action in ACTIONS
        for element_type in ELEMENT_TYPES
    ]
    documents = _parse(files, ELEMENT_TYPES, ["id"])
    return (
        documents.select("*", F.inline(F.array(*groups)))
        .drop("document")
        .where(F.array_size("tag_lists") > 0)
    )


def with_optimizer_barrier(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator so that Catalyst cannot inline it into downstream filters."""
    return F.explode(F.array(column))


def _parse(
    files: DataFrame,
    element_types: Sequence[str],
    attributes: Sequence[str],
    children: Iterable[str] = ("tag",),
) -> DataFrame:
    """Replace ``xml_text`` with the parsed ``document``, which is null if the XML is malformed."""
    child_fields = (
        f"{name}: array<struct<{_string_fields_ddl(CHILD_ATTRIBUTES[name], '@')}>>"
        for name in children
    )
    element_ddl = ", ".join([_string_fields_ddl(attributes, "@"), *child_fields])
    block_ddl = ", ".join(
        f"{element_type}: array<struct<{element_ddl}>>"
        for element_type in element_types
    )
    schema = (
        "".join(f"`{action}` array<struct<{block_ddl}>>, " for action in ACTIONS)
        + "corrupt string"
    )
    sanitized_xml = F.regexp_replace("xml_text", OTHER_NAME, "$0_")
    parsed = F.when(
        F.col("xml_text").rlike(SINGLE_ROOT),
        F.from_xml(sanitized_xml, schema, XML_OPTIONS),
    )
    return (
        files.withColumn("parsed", with_optimizer_barrier(parsed))
        .withColumn("document", F.expr("if(parsed.corrupt IS NULL, parsed, NULL)"))
        .drop("xml_text", "parsed")
    )


def _elements_for_action(action: str, element_type: str) -> Column:
    """Return the elements of the given type from all ``action`` blocks, in document order."""
    return F.expr(
        f"coalesce(flatten(array_compact(document.`{action}`.{element_type})), array())"
    )


def _raw_attribute_columns(element: Column) -> list[Column]:
    return [element[f"@{name}"].alias(f"raw_{name}") for name in NODE_ATTRIBUTES]


def _children(element: Column, name: str) -> Column:
    children = element[name].cast(
        f"array<struct<{_string_fields_ddl(CHILD_ATTRIBUTES[name])}>>"
    )
    return F.coalesce(children, F.array()).alias(f"{name}s")


def _string_fields_ddl(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f"`{prefix}{name}`: string" for name in names)
