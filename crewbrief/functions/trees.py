"""Navigate an XML document that is flattened into ``nodes``, an array in document order.

A missing node is null, and the null propagates through any further navigation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, get, transform

from crewbrief.functions.parsing import null_to_empty


def get_node(path: Column | str) -> Column:
    """Return the node at a slash-separated path, which must be one of the addresses requested at parse time."""
    return get("nodes", (array_position("nodes.address", path) - 1).cast("int"))


def get_node_value(path: str) -> Column:
    return null_to_empty(get_node(path)["value"])


def get_subtree(root: Column) -> Column:
    """Return ``root`` and all of its descendants."""
    return F.slice("nodes", root["number"], root["subtree_size"] + 1)


def children(parent: Column) -> Column:
    # The outer lambda binds the parent so that it is looked up once rather than once per node.
    return transform(
        array(parent),
        lambda root: F.filter(
            get_subtree(root), lambda n: n["parent"] == root["number"]
        ),
    )[0]


def get_child(parent: Column, name: str) -> Column:
    """Return the first child with the given name."""
    return get(F.filter(children(parent), lambda node: node["name"] == name), 0)
