"""The source query of a job: Spark SQL text run in a source database, or a ready DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from keyshift.sources.database import Database
from keyshift.sources.statements import parsed, sequence


@dataclass
class SourceBatch:
    """Rows of the source query, with the positions of columns the query left unnamed."""

    df: DataFrame
    unnamed: set[int] = field(default_factory=set)


def _select_list(plan) -> list:
    """The items that a parsed query selects (those of its first part, for a UNION)."""
    while plan is not None:
        kind = plan.getClass().getSimpleName()
        if kind in ("Project", "Aggregate"):
            return sequence(plan.projectList() if kind == "Project" else plan.aggregateExpressions())
        plan = plan.children().apply(0) if plan.children().size() else None
    return []


def _place(query: str, item, columns: Callable[[str], list[str]]) -> int:
    """The position of an unnamed item among the result columns: that of a name given to it."""
    name, at = "_named_to_find_it", item.child().origin().stopIndex().get() + 1
    while True:
        try:
            return columns(f"{query[:at]} AS {name} {query[at:]}").index(name)
        except ParseException:  # the item ends with brackets that its own text leaves out
            at = query.index(")", at) + 1


def unnamed_columns(spark: SparkSession, query: str, df: DataFrame,
                    columns: Callable[[str], list[str]]) -> set[int]:
    """Positions of result columns that the query did not name.

    Spark invents a name for an unaliased expression. It marks computed ones in the column's
    metadata, but not literals or casts, which only the parsed select list shows. Items after a
    ``*`` are counted from the end. One between two of them gets a name and is looked up among the
    result ``columns`` of the query changed in this way.
    """
    found = {i for i, f in enumerate(df.schema.fields)
             if f.metadata.get("__autoGeneratedAlias") == "true" or f.name == ""}
    items = _select_list(parsed(spark, query))
    kinds = [item.getClass().getSimpleName() for item in items]
    stars = [i for i, kind in enumerate(kinds) if "Star" in kind]
    for i, kind in enumerate(kinds):
        if kind == "UnresolvedAlias":
            if not stars or i < stars[0]:
                found.add(i)
            elif i > stars[-1]:
                found.add(len(df.columns) - len(items) + i)
            else:
                found.add(_place(query, items[i], columns))
    return found


def run_source_query(source: Database, query: str, as_of=None) -> SourceBatch:
    """Run the job's query in ``source`` (as of a time if given) and find unnamed columns."""
    df = source.sql(query, as_of=as_of)
    return SourceBatch(df, unnamed_columns(
        source.spark, query, df, lambda text: source.sql(text, as_of=as_of).columns))
