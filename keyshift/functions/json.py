"""RFC 8259 validity of JSON text.

Spark's JSON readers stop after the first complete value and ignore what follows, so
``{"a":1} x`` would pass them. The check therefore runs Python's strict parser inside an
Arrow-batched pandas UDF; it is applied only to columns declared as JSON.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ship this module's code with the UDF, so executors need not have the package installed
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# one punctuation mark, string or other scalar, with the white space around it
_TOKEN = re.compile(r"""[ \t\n\r]*+(?:
    (?P<mark>[][{},:])
  | (?P<string>"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")
  | -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9.eE]) | true | false | null
)[ \t\n\r]*+""", re.VERBOSE)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _valid_at_any_depth(text: str) -> bool:
    """The check without recursion, for text nested too deeply for the parser."""
    closers, expected, at = [], "value", 0
    while at < len(text):
        token = _TOKEN.match(text, at)
        if token is None:
            return False
        at, mark = token.end(), token["mark"]
        if expected in ("first", "next") and mark and closers and mark == closers[-1]:
            closers.pop()
            expected = "next"
        elif expected == "next" and mark == "," and closers:
            expected = "key" if closers[-1] == "}" else "value"
        elif expected == "colon" and mark == ":":
            expected = "value"
        elif expected == "key" or expected == "first" and closers[-1] == "}":
            if not token["string"]:
                return False
            expected = "colon"
        elif expected in ("first", "value") and mark in ("[", "{"):
            closers.append("]" if mark == "[" else "}")
            expected = "first"
        elif expected in ("first", "value") and not mark:
            expected = "next"
        else:
            return False
    return expected == "next" and not closers


def is_valid_json_text(text: str) -> bool:
    """True if ``text`` is exactly one JSON value with optional surrounding white space.

    Repeated object keys are allowed; NaN and Infinity are not.
    """
    try:
        # numbers stay text, as their size does not matter
        json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
    except RecursionError:
        return _valid_at_any_depth(text)
    except ValueError:
        return False
    return True


def object_members(text: str) -> list[tuple[str, str]] | None:
    """Names and value texts of a JSON object's own members; None if ``text`` is no valid object."""
    if not is_valid_json_text(text) or not text.lstrip(" \t\n\r").startswith("{"):
        return None
    members, depth, at = [], 0, 0
    name = start = None
    while at < len(text):
        token = _TOKEN.match(text, at)
        mark = token["mark"]
        if depth == 1 and start is None and token["string"]:
            name = json.loads(token["string"])
        elif depth == 1 and mark == ":":
            start = token.end()
        elif depth == 1 and mark in (",", "}") and start is not None:
            members.append((name, text[start:token.start()].strip(" \t\n\r")))
            start = None
        depth += (mark in ("{", "[")) - (mark in ("}", "]"))
        at = token.end()
    return members


@F.pandas_udf(T.BooleanType())
def _json_valid_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else is_valid_json_text(t)).astype("boolean")


def json_valid(col: Column | str) -> Column:
    """Boolean column: NULL for NULL input, else whether the text is valid JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return _json_valid_udf(c)


@F.pandas_udf(T.BooleanType())
def _json_elements_valid_udf(lists: pd.Series) -> pd.Series:
    return lists.map(lambda texts: None if texts is None else all(
        t is None or is_valid_json_text(t) for t in texts)).astype("boolean")


def json_elements_valid(col: Column | str) -> Column:
    """Boolean column: NULL for a NULL array, else whether all its non-NULL elements are JSON."""
    c = F.col(col) if isinstance(col, str) else col
    return _json_elements_valid_udf(c)
