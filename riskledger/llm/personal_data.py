"""Personal data in texts: e-mail addresses, IP addresses, payment cards, phone numbers.

Strict rules find what is certain. Beside them, looser patterns propose further
spans, overlapping ones included: single cards in a row of numbers, phone numbers
without a country code, addresses with letters beyond ASCII. Boosted trees judge
these by their format and by what stands around them. Their teachers are the
strict rules: a proposal counts as right if it is a span that the rules accept.
On proposals held back from the training, the lowest score from which on nearly
all are right becomes the threshold of each kind.

All of it is Spark SQL functions and Spark ML, so no text leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.llm.common import keep, read_table
from riskledger.session import work_dir

KINDS = ("email", "ip", "card", "phone")
# Every span lies in one of these: a word with an @ in it, or a run of digits and the signs that go with them.
ZONES = {"number": r"[+(]?[0-9][0-9\x20().+-]{5,}+", "address": r"(?<!\S)[^\s@]*+@\S*+"}
# Runs are taken whole (++), and an address starts where a run does, so that long runs are read once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2,3}[0-9]{0,3}(?![0-9])",
    "phone": r"(?<![0-9])\+?(?:[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Words that announce a kind when they stand shortly before it.
CUES = {"email": "mail|contact|write|@", "ip": "ip|host|server|address|login", "card": "card|visa|credit|pay|konto",
        "phone": "tel|phone|call|fax|mobil|cell"}
CONTEXT = 24
TREES, DEPTH = 20, 4
PRECISION = 0.95


def _matches(text: Column, pattern: str, **names: str | bool) -> Column:
    """Every match with the length of the gap before it; after the last one an entry without value for the rest."""
    both = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return F.transform(both, lambda m, i: F.struct(
        *[F.lit(v).alias(k) for k, v in names.items()], i.alias("i"), F.length(m["0"]).cast("long").alias("gap"),
        F.lower(F.right(m["0"], F.lit(CONTEXT))).alias("before"), F.left(m["0"], F.lit(1)).alias("head"),
        m["1"].alias("value")))


def _placed(matches: DataFrame, *keys: str) -> DataFrame:
    """``matches`` with ``end``, counted from where the text of their keys starts, and the character ``after``."""
    in_order = Window.partitionBy(*keys).orderBy("i")
    return matches.withColumn("end", F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(in_order)) \
        .withColumn("after", F.lead("head").over(in_order))


def proposed_spans(docs: DataFrame) -> DataFrame:
    """A written table of all matches: row, doc_id, kind, loose, start, end (exclusive), value, before, after.

    Places count code points. Every row of ``docs`` has a number in ``row`` and
    one entry at least, if only one without ``value``.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    text = F.col("text")
    addresses = F.when(text.contains("@"), _matches(text, ZONES["address"], zone="address"))
    zones = numbered.select("row", "doc_id", F.inline(F.concat(
        _matches(text, ZONES["number"], zone="number"), F.coalesce(addresses, F.array()))))
    zones = _placed(zones.repartition("row"), "row", "zone").select(
        "row", "doc_id", (F.col("end") - F.coalesce(F.length("value"), F.lit(0))).alias("zone_start"),
        F.col("before").alias("zone_before"), F.col("after").alias("zone_after"), "zone",
        F.col("i").alias("zone_i"), F.col("value").alias("text"))

    def both(kinds):
        return F.concat(*[_matches(text, p, kind=k, loose=loose) for k in kinds
                          for loose, p in ((False, STRICT[k]), (True, LOOSE[k]))])

    inside = zones.select("*", F.inline_outer(F.when(F.col("zone") == "address", both(["email"]))
                                              .otherwise(both(["ip", "card", "phone"]))))
    start = F.col("zone_start") + F.col("end")
    nearer = F.when(F.col("i") == 0, F.right(F.concat("zone_before", "before"), F.lit(CONTEXT))).otherwise(F.col("before"))
    # every row has a first zone of numbers, if only the rest of its text; its first entry stands for the row
    stands = (F.col("zone") == "number") & (F.col("zone_i") == 0) & (
        F.col("kind").isNull() | ((F.col("kind") == "ip") & ~F.col("loose") & (F.col("i") == 0)))
    placed = _placed(inside, "row", "zone", "zone_start", "kind", "loose")
    return keep(placed.where(F.col("value").isNotNull() | stands).select(
        "row", "doc_id", "kind", "loose", (start - F.length("value")).alias("start"), start.alias("end"), "value",
        nearer.alias("before"), F.when(F.col("after") != "", F.col("after")).otherwise(F.col("zone_after")).alias("after")),
        "spans")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def accepted() -> Column:
    """Whether a match of the strict patterns also passes its kind's check."""
    value, n = F.col("value"), F.length(_digits(F.col("value")))
    return (F.when(F.col("loose") | value.isNull(), False)
            .when(F.col("kind") == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(F.col("kind") == "card", n.between(14, 19) & F.call_function("luhn_check", _digits(value)))
            .when(F.col("kind") == "phone", n.between(10, 15)).otherwise(True))


def _features() -> dict[str, Column]:
    """Format and surroundings of a proposal, as numbers."""
    value, digits = F.col("value"), _digits(F.col("value"))
    runs = F.filter(F.split(value, "[^0-9]+"), lambda x: x != "")
    wide = {
        "digits": F.length(digits), "others": F.length(value) - F.length(digits), "runs": F.size(runs),
        "longest_run": F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)),
        "dots": F.length(value) - F.length(F.replace(value, F.lit("."), F.lit(""))),
        "bracket": value.contains("("), "hyphen": value.contains("-"), "space": value.contains(" "),
        "plain_at": value.contains("@"), "ascii": value.rlike(r"^[\x00-\x7F]*$"), "checksum": F.call_function("luhn_check", digits),
        "bytes": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "joined_before": F.col("before").rlike(r"[\p{L}\p{N}]$"), "quoted": F.col("before").rlike("[\"'=]$"),
        "joined_after": F.coalesce(F.col("after").rlike(r"[\p{L}\p{N}]"), F.lit(False)),
    }
    kinds = {f"is_{k}": F.col("kind") == k for k in KINDS}
    cues = {f"cue_{k}": F.col("before").rlike(words) for k, words in CUES.items()}
    return {f"_f_{name}": F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in (wide | kinds | cues).items()}


@dataclass
class SpanJudge:
    """The trees and, for each kind, the score from which on a proposal is taken; no trees take nothing."""

    trees: PipelineModel | None
    thresholds: dict[str, float]

    def score(self, proposals: DataFrame) -> DataFrame:
        """The proposals with ``score``, the trees' probability that the strict rules would accept them."""
        out = self.trees.transform(proposals.withColumns(_features()))
        return out.withColumn("score", vector_to_array("_p")[1]).drop(*_features(), "_x", "_p", "_r", "_y")

    def taken(self) -> Column:
        limit = F.lit(None).cast("double")
        for kind, least in self.thresholds.items():
            limit = F.when(F.col("kind") == kind, least).otherwise(limit)
        return F.coalesce(F.col("score") >= limit, F.lit(False))


def fit_judge(proposals: DataFrame, precision: float = PRECISION) -> SpanJudge:
    """Learn from proposals with a column ``right`` (0 or 1).

    The trees learn from all proposals in one half of the rows, the thresholds
    from all in the other. Where one outcome is missing there is nothing to learn.
    """
    halves = proposals.withColumn("_half", F.pmod(F.xxhash64("row"), F.lit(2)))
    training = halves.where("_half = 0")
    if training.select("right").distinct().count() < 2:
        return SpanJudge(None, {})
    names = list(_features())
    assemble = VectorAssembler(inputCols=names, outputCol="_x")
    trees = GBTClassifier(featuresCol="_x", labelCol="right", maxIter=TREES, maxDepth=DEPTH,
                          seed=42).fit(assemble.transform(training.withColumns(_features())))
    trees.setProbabilityCol("_p").setRawPredictionCol("_r").setPredictionCol("_y")
    judge = SpanJudge(PipelineModel([assemble, trees]), {})
    steps = (judge.score(halves.where("_half = 1")).groupBy("kind", F.floor(F.col("score") * 100).alias("step"))
             .agg(F.count("*").alias("all"), F.sum("right").alias("right")).collect())
    for kind in KINDS:
        seen = good = 0
        for r in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["step"]):
            seen, good = seen + r["all"], good + r["right"]
            if good >= precision * seen:
                judge.thresholds[kind] = r["step"] / 100
    return judge


def personal_spans(docs: DataFrame) -> DataFrame:
    """All spans of personal data: row, doc_id, kind, start, end, value, strict, score.

    ``strict`` spans are those of the strict rules; all of them are there. Of
    other proposals that overlap, directly or through others, the likeliest one
    is, unless a strict span is among them. Rows without any span have one entry
    with a null ``kind``. Repeated rows each count; a null text is empty.
    """
    work_dir(docs.sparkSession)
    found = proposed_spans(docs).withColumn("strict", accepted())
    by_place = found.groupBy("row", "doc_id", "kind", "start", "end").agg(
        F.max("strict").alias("strict"), F.max("loose").alias("loose"),
        *[F.max(c).alias(c) for c in ("value", "before", "after")])
    spans = keep(by_place.withColumn("right", F.col("strict").cast("int")), "places")
    judge = fit_judge(spans.where("loose"))
    strict = spans.where("strict").withColumn("score", F.lit(1.0))
    if judge.thresholds:
        strict = strict.unionByName(judge.score(spans.where("loose and not strict")).where(judge.taken()))
    rows = spans.select("row", "doc_id").distinct()
    until = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    best = Window.partitionBy("row", "island").orderBy(F.desc("strict"), F.desc("score"), "start", F.desc("end"), "kind")
    apart = F.coalesce(F.col("start") >= F.max("end").over(until), F.lit(True)).cast("int")
    chosen = (strict.withColumn("apart", apart).withColumn("island", F.sum("apart").over(so_far))
              .withColumn("place", F.row_number().over(best)).where("strict or place = 1"))
    return rows.join(chosen.select("row", "kind", "start", "end", "value", "strict", "score"), "row", "left")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then by kind."""
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(spans)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_spans(spans: DataFrame) -> DataFrame:
    """One row for every row of the documents: counts of strict spans by kind, their digest, and all spans."""
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    place = F.struct("start", number.alias("kind"), "end")
    strict = F.coalesce("strict", F.lit(False))
    return spans.groupBy("row", "doc_id").agg(
        *[F.count_if(strict & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        F.sha2(_listed(F.collect_list(F.when(strict, place))), 256).alias("base_sha256"),
        _listed(F.collect_list(F.when(F.col("kind").isNotNull(), place))).alias("spans")).drop("row")


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    Spans read kind:start:end, in code points, end exclusive; the counts and the
    digest cover those of the strict rules, ``spans`` lists the others too. An
    empty table gives no rows.
    """
    return document_spans(personal_spans(read_table(spark, data_dir, "documents")))
