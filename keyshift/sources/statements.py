"""What a query's text says before anything is run: whether it only reads, and from which tables."""

from __future__ import annotations

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

_ENDING = re.compile(r"(?:;|\s|--[^\n]*|/\*(?:(?!\*/).)*\*/)+\Z", re.S)


def parsed(spark: SparkSession, query: str):
    """The query's parsed plan; nothing is looked up or run."""
    return spark._jsparkSession.sessionState().sqlParser().parsePlan(query)


def read_only_plan(spark: SparkSession, query: str):
    """The parsed plan of ``query``; ``ValueError`` unless it is one statement that only reads.

    Only such a statement can stand as a subquery. A closing semicolon and comments after it are
    allowed, as they are in a statement of its own.
    """
    ends = [m.start() for m in re.finditer(";", query) if _ENDING.match(query, m.start())]
    for text in (query, *(query[:end] for end in ends)):
        try:
            return parsed(spark, f"SELECT * FROM (\n{text}\n)")
        except ParseException as e:
            error = e
    parsed(spark, query)  # text that is no statement at all fails with its own message
    raise ValueError("a source query must be a single statement that only reads") from error


def sequence(items) -> list:
    """A Scala sequence as a list."""
    return [items.apply(i) for i in range(items.size())]


def tables_read(plan, defined: frozenset[str] = frozenset()) -> set[tuple[str, ...]]:
    """Names of the tables that a parsed plan reads, subqueries included, in lower case.

    Each name is a tuple of its parts, the table last. Names that the query defines itself with
    WITH are no tables where they are in scope.
    """
    kind = plan.getClass().getSimpleName()
    if kind == "UnresolvedRelation":
        name = tuple(part.lower() for part in sequence(plan.multipartIdentifier()))
        return set() if len(name) == 1 and name[0] in defined else {name}
    if kind == "PlanWithUnresolvedIdentifier":
        raise ValueError("a source query must name its tables in plain text")
    found: set[tuple[str, ...]] = set()
    inner = sequence(plan.innerChildren())
    if kind == "UnresolvedWith":
        for body in inner:  # each sees the names defined before it, and itself if recursive
            name = body.alias().lower()
            found |= tables_read(body, defined | {name} if plan.allowRecursion() else defined)
            defined |= {name}
        inner = []
    for child in (*sequence(plan.children()), *inner):
        found |= tables_read(child, defined)
    return found


def columns_read(df: DataFrame, database: str) -> dict[str, list[str]]:
    """The tables of ``database`` that an analysed query reads, each with its columns in use.

    A column is in use if any expression of the query needs it or the result has it. Nothing is run.
    """
    used: set[int] = set()
    tables: list[tuple[str, list]] = []

    def walk(plan) -> None:
        if plan.getClass().getSimpleName() == "View":
            name = plan.desc().identifier()
            if name.database().getOrElse(None) == database:
                tables.append((name.table(), sequence(plan.output())))
                return
        if not (plan.getClass().getSimpleName() == "Project" and plan.getTagValue(merged).isDefined()):
            used.update(a.exprId().id() for a in sequence(plan.references().toSeq()))
        for inner in (*sequence(plan.children()), *sequence(plan.innerChildren())):
            walk(inner)

    # JOIN ... USING lists all columns of both sides below the query's own select list
    merged = df.sparkSession._jvm.org.apache.spark.sql.catalyst.plans.logical.Project.hiddenOutputTag()
    plan = df._jdf.queryExecution().analyzed()
    used.update(a.exprId().id() for a in sequence(plan.output()))
    walk(plan)
    found: dict[str, dict[str, bool]] = {}
    for name, columns in tables:
        known = found.setdefault(name, {c.name(): False for c in columns})
        for c in columns:
            known[c.name()] |= c.exprId().id() in used
    return {name: [c for c, needed in known.items() if needed] for name, known in found.items()}
