"""Flatten XML with an unknown schema, which ``from_xml`` cannot parse."""

import sys
from collections.abc import Collection
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Serialize the parser with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_TYPE = pa.struct(
    {
        "number": pa.int32(),
        "parent": pa.int32(),
        "name": pa.string(),
        "value": pa.string(),
        "subtree_size": pa.int32(),
        "address": pa.string(),
        "path": pa.string(),
        "ordinals": pa.string(),
    }
)
_DOCUMENT_TYPE = pa.struct({"problem": pa.string(), "nodes": pa.list_(_NODE_TYPE)})


def _flatten(xml_text: str, addresses: Collection[str], with_paths: bool) -> list[dict]:
    nodes, stack, text_buffer = [], [], []
    unvisited = {
        address.rsplit("/", levels)[0]
        for address in addresses
        for levels in range(address.count("/") + 1)
    }

    def flush_text() -> None:
        text = "".join(text_buffer)
        text_buffer.clear()
        if text.strip(" \t\r\n"):
            stack[-1]["value"] = text

    def on_start(name: str, _attributes: dict) -> None:
        flush_text()
        node = {"number": len(nodes), "name": name, "value": "", "children": 0}
        if not stack:
            node |= {"address": "", "path": "", "ordinals": ""}
        else:
            parent = stack[-1]
            node["parent"] = parent["number"]
            if (
                "address" in parent
                and (address := f"{parent['address']}/{name}".removeprefix("/"))
                in unvisited
            ):
                unvisited.remove(address)
                node["address"] = address
            if with_paths:
                node["path"] = f"{parent['path']}/{name}".removeprefix("/")
                node["ordinals"] = (
                    f"{parent['ordinals']}.{parent['children']}".removeprefix(".")
                )
            parent["children"] += 1
        nodes.append(node)
        stack.append(node)

    def on_end(_name: str) -> None:
        flush_text()
        node = stack.pop()
        node["subtree_size"] = len(nodes) - 1 - node["number"]

    parser = expat.ParserCreate()
    if addresses or with_paths:
        (
            parser.StartElementHandler,
            parser.EndElementHandler,
            parser.CharacterDataHandler,
        ) = (on_start, on_end, text_buffer.append)
    parser.Parse(xml_text, True)
    return nodes[1:]


def parse_document(
    xml_bytes: bytes | None, addresses: Collection[str] = (), with_paths: bool = False
) -> dict:
    """Parse a single document into the struct described in :func:`parse_xml_column`."""
    if not xml_bytes:
        return {"problem": "empty document"}
    try:
        return {"nodes": _flatten(xml_bytes.decode(), addresses, with_paths)}
    except UnicodeDecodeError:
        return {"problem": "invalid UTF-8"}
    except expat.ExpatError as error:
        return {"problem": f"malformed XML: {error}"}


def parse_xml_column(
    xml_col: Column, addresses: Collection[str] = (), with_paths: bool = False
) -> Column:
    """Parse UTF-8 XML bytes into a struct with either the ``nodes`` or the parse error in ``problem``.

    The nodes are the elements below the root, with ``number`` counting from 1 in document order. ``value``
    is the element's last non-blank direct text segment. Each slash-separated path in ``addresses`` is
    resolved by taking the first child of each name, and the matching node has that path as its ``address``.

    ``with_paths`` also gives every node its ``path`` of names and its ``ordinals`` of sibling positions,
    which take memory quadratic in the depth. With neither option, the document is only checked for well-formedness.
    """

    def parse_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                parse_document(doc, addresses, with_paths)
                for doc in documents.to_pylist()
            ],
            _DOCUMENT_TYPE,
        )

    return arrow_udf(parse_batch, from_arrow_type(_DOCUMENT_TYPE)).asNondeterministic()(
        xml_col
    )
