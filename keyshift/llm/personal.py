"""Personal data: candidate spans, boosted trees and calibrated thresholds.

Strict patterns with checks (octets, check digits, digit counts) give the base spans, which always
stand. They miss numbers in a form of their own: a phone number without its plus sign, a card
number with a slip in one digit, a number right next to another. So a loose generator proposes every
stretch of 8 to 19 digits outside the base spans that starts and ends with a group of digits, once
as a card and once as a phone number. Boosted trees judge each proposal by its format and context.
They learn from the corpus itself, where base spans are right for their own kind and all else is
wrong. Thresholds are set on documents kept out of training, such that selected proposals reach
``PRECISION``; numbers with a card's check digit have their own. Of overlapping proposals the best one stands.

Secrets such as access tokens have no strict pattern. Every long run of letters and digits is
proposed, and those assigned to a telling name (``api_key = "..."``) teach the trees what a secret
looks like. Runs without such a name are selected where that look alone is precise enough.

Everything runs as DataFrame functions and Spark's own tree ensembles. Features are small whole
numbers, so that training reads one weighted row per combination and not one per span.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from keyshift.llm.common import broadcast_if_small, read_table, staged

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
LEAST_PROPOSALS = 50
BROADCAST_ROWS = 200_000

# A match starts where its first run of characters starts or where the last match ended, and gives
# nothing back, which keeps the search linear in long runs.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
              r"(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# the same patterns narrowed to texts worth a closer look
_WORTH = {"card": r"[0-9](?:[\x20-]?[0-9]){12}"}
# what may stand between the digit groups of one number
_JOINT = r"^[\x20().-]{1,3}$"
MOST_GROUPS = 19
_NUMBER_WORTH = r"[0-9](?:[\x20().-]{0,3}[0-9]){7}"
# long runs that mix letters and digits, and what stands before one that is named as a secret
SECRET = (r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])"
          r"[A-Za-z0-9_+/-]{16,}+")
_NAMED = (r"(?i)(token|secret|passwd|password|(api|access|private|secret)[ _-]?key|credentials?)"
          r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?$")
_FEATURES = ("as_card", "as_secret", "digits", "marks", "groups", "brackets", "glued", "hinted")


def _row() -> Column:
    """Tells texts apart; rows that repeat an id with the same text are one."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def _matches(documents: DataFrame, pattern: str, worth: str) -> DataFrame:
    """Each match with its place: ``doc_id``, ``_row``, ``start``, ``end``, ``match``, ``before``.

    Splitting a text at its matches gives the stretches between them, and the lengths of both add
    up to positions. ``before`` is the end of the stretch before the match.
    """
    pieces = (documents.where(F.col("text").rlike(worth))
              .select("doc_id", _row().alias("_row"), F.posexplode(F.arrays_zip(
                  F.split("text", pattern).alias("gap"),
                  F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))))
              .select("doc_id", "_row", "pos", "col.match", F.length("col.gap").alias("_gap"),
                      F.right("col.gap", F.lit(24)).alias("before")).distinct())
    so_far = Window.partitionBy("_row").orderBy("pos")
    length = F.coalesce(F.length("match"), F.lit(0))
    end = F.sum(F.col("_gap") + length).over(so_far)
    return (pieces.withColumn("end", end).withColumn("start", F.col("end") - length)
            .where(F.col("match").isNotNull())
            .select("doc_id", "_row", "start", "end", "match", "before"))


def _digits(column: str = "match") -> Column:
    return F.regexp_replace(column, "[^0-9]", "")


def _holds(kind: str) -> Column:
    """Whether a match of a kind's pattern passes its checks."""
    n = F.length(_digits())
    if kind == "ip":
        return F.forall(F.split("match", r"\."),
                        lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return n.between(13, 19) & F.call_function("luhn_check", _digits())
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def base_spans(documents: DataFrame) -> DataFrame:
    """Spans of the strict patterns: ``doc_id``, ``_row``, ``kind``, ``start``, ``end``, ``match``
    and ``before``."""
    return reduce(DataFrame.unionAll, [
        _matches(documents, PATTERNS[kind], _WORTH.get(kind, PATTERNS[kind])).where(_holds(kind))
        .select("doc_id", "_row", F.lit(kind).alias("kind"), "start", "end", "match", "before")
        for kind in KINDS])


class Selector(NamedTuple):
    """Trees that judge proposals, and the least probability for numbers and for secrets.

    Proposals with a mark of their own, a right check digit or a telling name, have their own.
    """

    model: GBTClassificationModel
    number: float
    checked_number: float
    secret: float
    named_secret: float


def _free_numbers(documents: DataFrame, base: DataFrame) -> DataFrame:
    """Stretches of whole digit groups outside base spans, with 8 to 19 digits.

    They overlap. ``_run`` numbers the runs of neighbouring groups in a text.
    """
    groups = _matches(documents, r"[0-9]++", _NUMBER_WORTH)
    # a group is covered if a base span that starts before the group's end reaches into it
    places = groups.withColumn("_at", F.col("end") - 1).withColumn("_reach", F.lit(None).cast("long"))
    places = places.unionByName(
        base.join(groups.select("_row").distinct(), "_row", "left_semi")
        .select("doc_id", "_row", "start", "end", F.lit(None).cast("string").alias("match"),
                F.lit(None).cast("string").alias("before"), F.col("start").alias("_at"),
                F.col("end").alias("_reach")))
    so_far = Window.partitionBy("_row").orderBy("_at", F.col("_reach").desc_nulls_last())
    placed = (places.withColumn("_covered", F.coalesce(F.max("_reach").over(so_far), F.lit(0))
                                > F.col("start")).where(F.col("match").isNotNull()))
    in_text = Window.partitionBy("_row").orderBy("start")
    apart = F.col("_covered") | ~F.col("before").rlike(_JOINT)
    runs = (placed.withColumn("_run", F.sum(apart.cast("int")).over(in_text))
            .where(~F.col("_covered")))
    ahead = Window.partitionBy("_row", "_run").orderBy("start").rowsBetween(0, MOST_GROUPS - 1)
    words = F.transform(F.slice("_ahead", 1, F.col("_n")), lambda g, i: F.when(
        i == 0, g["match"]).otherwise(F.concat(g["before"], g["match"])))
    opening = F.when(F.col("match").contains(")"), F.regexp_extract("before", r"\+?\(?$", 0)
                     ).otherwise(F.regexp_extract("before", r"\+$", 0))
    return (runs.withColumn("_ahead", F.collect_list(F.struct("end", "match", "before")).over(ahead))
            .withColumn("_n", F.explode(F.sequence(F.lit(1), F.size("_ahead"))))
            .withColumn("match", F.array_join(words, ""))
            .where(F.length(_digits()).between(8, 19))
            .withColumn("_opening", opening)
            .select("doc_id", "_row", "_run", (F.col("start") - F.length("_opening")).alias("start"),
                    F.element_at("_ahead", F.col("_n"))["end"].alias("end"),
                    F.concat("_opening", "match").alias("match"),
                    F.expr("left(before, length(before) - length(_opening))").alias("before")))


def proposals(documents: DataFrame, base: DataFrame) -> DataFrame:
    """Numbers, proposed as card and as phone, and long mixed runs, as secrets, with features.

    The numbers are base spans, from which the trees learn, and all free numbers. ``right`` tells
    whether a proposal is a base span of the proposed kind or a named secret, ``taken`` whether it
    is a base span of any kind, ``checked`` whether it is proposed as a card and has the right check
    digit, or is a named secret.
    """
    numbers = (base.where(F.col("kind") != "email").withColumnRenamed("kind", "_is")
               .where(F.length(_digits()).between(8, 19))
               .unionByName(_free_numbers(documents, base), allowMissingColumns=True))
    secret, named = F.col("kind") == "secret", F.col("before").rlike(_NAMED)
    marks = F.regexp_replace(F.regexp_replace("match", r"^\+?\(?", ""), "[0-9]", "")
    hint = r"(?i)(tel|phone|call|fax|mobile|card|visa|credit)[^0-9]*$"
    return (numbers.withColumn("kind", F.explode(F.array(F.lit("card"), F.lit("phone"))))
            .unionByName(_matches(documents, SECRET, SECRET).withColumn("kind", F.lit("secret")),
                         allowMissingColumns=True)
            .select("doc_id", "_row", "_run", "kind", "start", "end",
                    F.when(secret, named).otherwise(F.coalesce(
                        F.col("_is") == F.col("kind"), F.lit(False))).alias("right"),
                    F.col("_is").isNotNull().alias("taken"),
                    ((F.col("kind") == "card") & _holds("card") | secret & named).alias("checked"),
                    (F.col("kind") == "card").cast("int").alias("as_card"),
                    secret.cast("int").alias("as_secret"),
                    F.least(F.length(_digits()), F.lit(32)).alias("digits"),
                    F.least(F.length(marks), F.lit(8)).alias("marks"),
                    F.least(F.size(F.regexp_extract_all("match", F.lit("[0-9]+"), F.lit(0))),
                            F.lit(6)).alias("groups"),
                    F.col("match").contains(")").cast("int").alias("brackets"),
                    F.col("before").rlike(r"[\p{L}0-9_=/.-]$").cast("int").alias("glued"),
                    F.col("before").rlike(hint).cast("int").alias("hinted")))


def _best_apart(scored: DataFrame) -> DataFrame:
    """The best of overlapping proposals: with a right check digit, then likelier, then longer."""
    rank = F.struct((~F.col("checked")).alias("unchecked"), (-F.col("_p")).alias("unlikely"),
                    (F.col("start") - F.col("end")).alias("short"), "start", "end", "kind")
    chosen = F.array_sort(F.collect_list(rank))
    return (scored.groupBy("doc_id", "_row", "_run").agg(chosen.alias("_ranked"))
            .withColumn("_best", F.explode(F.aggregate(
                "_ranked", F.slice("_ranked", 1, 0),
                lambda kept, x: F.when(
                    F.exists(kept, lambda k: (k["start"] < x["end"]) & (k["end"] > x["start"])),
                    kept).otherwise(F.concat(kept, F.array(x))))))
            .select("doc_id", "_row", "_best.kind", "_best.start", "_best.end"))


def _vector() -> Column:
    return array_to_vector(F.array(*[F.col(f).cast("double") for f in _FEATURES]))


def _threshold(scored: list[Row], precision: float) -> float:
    """The least probability from which on ``precision`` is reached; above 1 if there is none."""
    threshold, total, right = 2.0, 0.0, 0.0
    for r in scored:
        total, right = total + r["n"], right + r["ok"]
        if right >= precision * total:
            threshold = r["p"]
    return threshold


def fit_selector(proposed: DataFrame, precision: float = PRECISION) -> Selector | None:
    """Boosted trees over all proposals, and the thresholds that reach ``precision``.

    One document in five sets them and takes no part in training. Free numbers with a right check
    digit have no label, as only their neighbours keep them from being base spans. None if there are too few
    proposals, if all are right or all wrong, or if no threshold is precise enough.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labelled = proposed.where(F.col("taken") | ~F.col("checked") | (F.col("as_secret") == 1))
    cells = staged(labelled.groupBy(*_FEATURES, "checked",
                                    F.coalesce(held_out, F.lit(False)).alias("held"),
                                    F.col("right").cast("double").alias("label"))
                   .agg(F.count(F.lit(1)).cast("double").alias("weight"))
                   .withColumn("features", _vector()), "span-features")
    seen = {r[0]: r[1] for r in cells.where(~F.col("held")).groupBy("label")
            .agg(F.sum("weight")).collect()}
    if len(seen) < 2 or sum(seen.values()) < LEAST_PROPOSALS:
        return None
    model = GBTClassifier(weightCol="weight", maxIter=8, maxDepth=3, seed=1).fit(
        cells.where(~F.col("held")).coalesce(1))
    judged = model.transform(cells.where("held")).withColumn("p", vector_to_array("probability")[1])
    thresholds = [_threshold(those.groupBy("p").agg(
        F.sum("weight").alias("n"), F.sum(F.col("weight") * F.col("label")).alias("ok"))
        .orderBy(F.desc("p")).collect(), precision) for those in (
            judged.where("as_secret = 0"), judged.where("as_secret = 0 and checked"),
            judged.where("as_secret = 1"), judged.where("as_secret = 1 and checked"))]
    return None if min(thresholds) > 1 else Selector(model, *thresholds)


def learn_selector(documents: DataFrame, precision: float = PRECISION) -> Selector | None:
    """A selector learned from a large corpus, for use on tables too small to learn from."""
    base = staged(base_spans(documents), "base-spans")
    return fit_selector(staged(proposals(documents, base), "proposed-spans"), precision)


def personal_spans(documents: DataFrame, selector: Selector | None = None) -> DataFrame:
    """Base spans and selected proposals: ``doc_id``, ``_row``, ``kind``, ``start``, ``end``,
    ``base``. Positions count code points, and ``end`` is exclusive.

    Without a ``selector`` one is learned from the documents themselves; where they are too few for
    that, only base spans are returned. ``_row`` stands for the id and text. Null and empty texts have no spans. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    base = staged(base_spans(documents), "base-spans")
    proposed = staged(proposals(documents, base), "proposed-spans")
    found = base.drop("match", "before").withColumn("base", F.lit(True))
    selector = selector or fit_selector(proposed)
    if selector is None:
        return found
    secret = F.col("as_secret") == 1
    least = F.when(secret, selector.secret).otherwise(selector.number)
    if_checked = F.when(secret, selector.named_secret).otherwise(selector.checked_number)
    chosen = (selector.model.transform(
                  proposed.where(~F.col("taken")).withColumn("features", _vector()))
              .withColumn("_p", vector_to_array("probability")[1])
              .where((F.col("_p") >= least) | F.col("checked") & (F.col("_p") >= if_checked)))
    secrets = chosen.where(secret).select("doc_id", "_row", "kind", "start", "end")
    # digits within a secret are no number of their own
    around = secrets.select("_row", F.col("start").alias("_from"), F.col("end").alias("_to"))
    numbers = _best_apart(chosen.where(~secret)).alias("n").join(
        around.alias("s"), F.expr("n._row = s._row AND start >= _from AND end <= _to"), "left_anti")
    return found.unionByName(numbers.unionByName(secrets)
                             .withColumn("base", F.lit(False)))


def redact(documents: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """``documents`` with each personal span replaced by its kind in brackets, as in ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the first. All rows and columns
    stay; rows without spans are unchanged.
    """
    if spans is None:
        spans = staged(personal_spans(documents), "personal-spans")
    before = Window.partitionBy("_row").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("_row").orderBy("start", "end")
    merged = (spans.withColumn("_new", (F.col("start") >= F.coalesce(
                  F.max("end").over(before), F.lit(0))).cast("int"))
              .withColumn("_island", F.sum("_new").over(so_far))
              .groupBy("_row", "_island").agg(
                  F.min("start").alias("start"), F.max("end").alias("end"),
                  F.min_by("kind", F.struct("start", "end", "kind")).alias("kind"))
              .withColumn("from", F.coalesce(F.lag("end").over(
                  Window.partitionBy("_row").orderBy("start")), F.lit(0)))
              .groupBy("_row").agg(F.array_sort(F.collect_list(
                  F.struct("start", "end", "from", "kind"))).alias("_redact_spans")))
    text = F.col("text")
    clean = F.concat(
        F.array_join(F.transform("_redact_spans", lambda s: F.concat(
            F.substring(text, (s["from"] + 1).cast("int"), (s["start"] - s["from"]).cast("int")),
            F.lit("["), F.upper(s["kind"]), F.lit("]"))), ""),
        F.substring(text, (F.element_at("_redact_spans", -1)["end"] + 1).cast("int"),
                    F.lit(2**31 - 1)))
    merged = staged(merged.select(F.col("_row").alias("_redact_row"), "_redact_spans"), "redactions")
    return (documents.withColumn("_redact_row", _row())
            .join(broadcast_if_small(merged, BROADCAST_ROWS), "_redact_row", "left")
            .withColumn("text", F.when(F.col("_redact_spans").isNotNull(), clean).otherwise(text))
            .select(*[F.col(f"`{c.replace('`', '``')}`") for c in documents.columns]))


def span_digest(documents: DataFrame, selector: Selector | None = None) -> DataFrame:
    """Counts and positions of personal data in each document.

    Returns ``doc_id``, a count of base spans per kind, ``base`` and ``spans``: base and all spans
    as ``kind:start:end``, by kind and start, joined by commas. A null text has none. Every input
    row gives a row; extra columns are not read.
    """
    order = F.array_position(F.array(*[F.lit(k) for k in (*KINDS, "secret")]),
                             F.col("kind"))
    listed = F.struct(order.alias("k"), "start", F.concat_ws(":", "kind", "start", "end").alias("s"))

    def joined(chosen: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.when(chosen, listed))),
                                        lambda x: x["s"]), ",")

    found = personal_spans(documents, selector).groupBy("doc_id").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        joined(F.col("base")).alias("base"), joined(F.lit(True)).alias("spans"))
    return (documents.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}")
                                for k in KINDS],
                    F.coalesce("base", F.lit("")).alias("base"),
                    F.coalesce("spans", F.lit("")).alias("spans")))


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document of the folder."""
    return span_digest(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
