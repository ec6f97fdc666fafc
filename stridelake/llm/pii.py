"""Personal data in documents: strict formats, and boosted trees for what comes close.

Addresses, card and phone numbers that fit their strict format are always found. Loose
generators then propose further spans, which may overlap. Gradient-boosted trees rate each by its format and its context; a
threshold calibrated on held-out proposals decides which are redacted as well. They learn
from spans of strict format and from the same spans written in looser ways, such as a phone
number without its plus sign. All of it is column expressions, the trees included.

The patterns take any text in linear time: repeated groups are possessive, so they
neither backtrack nor recurse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.common import id_and_text, read_corpus
from stridelake.sources.storage import settle

#: Kinds in the order in which spans of equal start are listed.
KINDS = ["email", "ip", "card", "phone"]
_LOCAL = r"[A-Za-z0-9._%+-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Proposals: numbers with loose separators, numbers without spaces, and anything like an address.
GENERATORS = {
    "loose_number": r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "tight_number": r"(?<![0-9])[0-9]++(?:[.-][0-9]++)*+",
    "address": r"(?<![^\s@])[^\s@]++\s?(?:@|[\[(]at[\])])\s?[^\s@]++",
}
CONTEXT_CHARS = 16
#: Matches located before their spans are joined to the others.
BLOCK = 256
CUES = r"(?i)(tel|phone|call|fax|mail|contact|card|visa|addr|\bip\b)"

TREES = 10
DEPTH = 4
#: Share of the held-out proposals above the threshold that must be confirmed.
PRECISION = 0.95

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SPAN = "array<struct<start:int,end:int,match:string,before:string,after:string>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    """What a match must fulfil beyond its pattern."""
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        return n.between(12, 19) & F.call_function("luhn_check", _digits(match))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _located(matches: Column, text: Column, pattern: str) -> Column:
    """Places of all matches: what lies between them tells where each begins.

    Adding to an array copies it, so spans are gathered in blocks and joined at the end.
    """
    between = F.split(text, pattern, -1)
    pairs = F.slice(F.arrays_zip(matches.alias("match"), between.alias("before"),
                                 F.slice(between, 2, F.size(matches)).alias("after")), 1, F.size(matches))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["before"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"),
                        F.right(pair["before"], F.lit(CONTEXT_CHARS)).alias("before"),
                        F.left(pair["after"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(_SPAN).alias("spans"))
        return _let(F.aggregate(block, start, step), lambda found: F.struct(
            found["at"].alias("at"), F.concat(done["blocks"], F.array(found["spans"])).alias("blocks")))

    def locate(pairs: Column) -> Column:
        last = F.floor((F.size(pairs) - 1) / BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["blocks"]))

    return F.when(F.size(matches) > 0, _let(pairs, locate)).otherwise(F.array().cast(_SPAN))


def _base_spans(kind: str) -> Column:
    """The valid matches in column ``kind`` as (start, kind, end)."""
    valid = F.filter(F.col(kind), lambda s: _valid(kind, s["match"]))
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                                                 s["end"].alias("end")))


def _features(span: Column) -> dict[str, Column]:
    match = span["match"]

    def count(chars: str) -> Column:
        return F.length(F.regexp_replace(match, f"[^{chars}]", ""))

    values = {
        "digits": count("0-9"), "length": F.length(match), "dots": count("."), "spaces": count(r"\s"),
        "hyphens": count("-"), "brackets": count("()"), "letters": count("A-Za-z"), "at": count("@"),
        "plus": F.startswith(match, F.lit("+")), "luhn": F.call_function("luhn_check", _digits(match)),
        "letter_before": span["before"].rlike("[A-Za-z0-9=_]$"), "letter_after": span["after"].rlike("^[A-Za-z0-9_]"),
        "cue": span["before"].rlike(CUES),
    }
    return {k: F.coalesce(v.cast("double"), F.lit(0.0)) for k, v in values.items()}


def _rewritten(span: Column) -> Column:
    """A span in the looser ways in which people write it, in its context and without any.

    Ways that change nothing are left out.
    """
    match = span["match"]
    ways = [F.regexp_replace(match, r"^\+", ""), F.regexp_replace(match, r"^\+[0-9]{1,2}[\x20.-]?(?=\(?[0-9])", ""),
            F.translate(F.regexp_replace(match, r"^\+", ""), " -", ".."), F.replace(match, F.lit("@"), F.lit(" (at) ")),
            F.replace(match, F.lit("@"), F.lit("[at]"))]
    other = F.array_except(F.array(*ways), F.array(match))

    def placed(before: Column) -> Column:
        return F.transform(other, lambda m: F.struct(m.alias("match"), before.alias("before"), span["after"].alias("after")))

    return F.concat(placed(span["before"]), placed(F.lit("")))


def find_candidates(docs: DataFrame, raw: bool = False) -> DataFrame:
    """(doc_id, text, base, candidates) for every row: confirmed spans and rated proposals' features.

    With ``raw``, the candidates are the proposals as found.
    """
    patterns = FORMATS | GENERATORS
    found = id_and_text(docs).select("doc_id", "text", *[
        F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"m_{k}") for k, p in patterns.items()])
    found = found.select("doc_id", "text", *[
        _located(F.col(f"m_{k}"), F.col("text"), p).alias(k) for k, p in patterns.items()])
    base = [_base_spans(kind) for kind in KINDS]
    proposals = F.concat(*[F.col(g) for g in GENERATORS])
    found = found.select("doc_id", "text", F.array_sort(F.concat(*base)).alias("base"), proposals.alias("proposals"))

    if raw:
        return found.withColumnRenamed("proposals", "candidates")

    def rated(s: Column) -> Column:
        features = F.struct(*[v.alias(k) for k, v in _features(s).items()])
        kind = (F.when(s["match"].rlike(r"@|\bat\b"), 0).when(s["match"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1)
                .when(F.length(_digits(s["match"])) >= 12, 2).otherwise(3))
        return F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"), features.alias("features"))

    return found.select("doc_id", "text", "base", F.transform("proposals", rated).alias("candidates"))


def _tree(node, features: Column, names: list[str]) -> Column:
    """A fitted tree as a conditional expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[names[split.featureIndex()]] <= float(split.threshold()),
                  _tree(node.leftChild(), features, names)).otherwise(_tree(node.rightChild(), features, names))


class SpanModel:
    """Boosted trees over a proposal's features, and the score from which it is redacted."""

    def __init__(self, names: list[str], trees: list, weights: list[float], threshold: float = 2.0):
        self.names, self.trees, self.weights, self.threshold = names, trees, weights, threshold

    def score(self, features: Column) -> Column:
        margin = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights):
            margin = margin + F.lit(float(weight)) * _tree(tree, features, self.names)
        return 1 / (1 + F.exp(-2 * margin))


def train_span_model(docs: DataFrame) -> SpanModel:
    """Fit on the proposals in all documents; a third of the documents sets the threshold.

    A proposal counts as confirmed if it is exactly a span of strict format; rewritten in
    looser ways it is a further example. Other proposals count against, but for long numbers
    and addresses that follow a cue such as "phone": they may well be personal data. Where
    all examples agree there is nothing to learn, and no span is added. Examples with the same
    features are fitted as one of their joint weight.
    """
    found = find_candidates(docs, raw=True)
    # An inner explode would first look for candidates to filter by, and so find them twice.
    each = found.select("base", "doc_id", F.explode_outer("candidates").alias("c")).where("c IS NOT NULL")
    confirmed = F.exists("base", lambda b: (b["start"] == F.col("c.start")) & (b["end"] == F.col("c.end")))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    each = each.select("c", confirmed.cast("double").alias("label"), held.alias("held"))
    as_found = F.array(F.struct("c.match", "c.before", "c.after"))
    examples = F.when(F.col("label") == 1, F.concat(as_found, _rewritten(F.col("c")))).otherwise(as_found)
    each = each.select(F.explode_outer(examples).alias("c"), "label", "held")
    each = each.select(*[v.alias(k) for k, v in _features(F.col("c")).items()], "label", "held")
    names = [c for c in each.columns if c not in ("label", "held")]
    each = each.where("label = 1 OR cue = 0 OR digits < 9 AND letters = 0").groupBy(*each.columns)
    each = settle(each.agg(F.count("*").cast("double").alias("weight")), "pii-examples")
    kinds = {tuple(r) for r in each.select("held", "label").distinct().collect()}
    if len(kinds) < 4:
        return SpanModel(names, [], [])
    vectors = VectorAssembler(inputCols=names, outputCol="vector").transform(each.where("NOT held"))
    fitted = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vectors)
    model = SpanModel(names, [t._call_java("rootNode") for t in fitted.trees], fitted.treeWeights)
    bins = (each.where("held").select(F.floor(model.score(F.struct(*names)) * 100).alias("score"), "label", "weight")
            .groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy(F.desc("score")).collect())
    right = total = 0
    for b in bins:
        right, total = right + b["right"], total + b["n"]
        if right >= PRECISION * total:
            model.threshold = max(b["score"] / 100, 0.5)
    return model


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """(doc_id, text, base, added) for every row; spans are (start, kind, end) in code points.

    ``base`` has all spans of strict format. ``added`` has proposals that the trees
    accept, the best first, that touch neither a base span nor one another. Null and empty texts have none.
    """
    found = find_candidates(docs)
    if not model.trees:
        return found.select("doc_id", "text", "base", F.slice("base", 1, 0).alias("added"))
    scored = F.transform("candidates", lambda c: F.struct(
        model.score(c["features"]).alias("score"), c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    free = F.filter("candidates", lambda c: ~F.exists("base", lambda b: _overlap(b, c)))
    found = found.select("doc_id", "text", "base", free.alias("candidates"))
    found = found.select("doc_id", "text", "base", F.filter(scored, lambda c: c["score"] >= model.threshold).alias("likely"))

    def choose(kept: Column, c: Column) -> Column:
        return F.when(F.exists(kept, lambda k: _overlap(k, c)), kept).otherwise(F.concat(kept, F.array(c)))

    # The best first: a proposal only gives way to one that stays.
    by_score = F.reverse(F.array_sort(F.array_distinct("likely")))
    chosen = F.aggregate(by_score, F.slice("likely", 1, 0), choose)
    added = F.transform(chosen, lambda c: F.struct(
        c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return found.select("doc_id", "text", "base", added.alias("added"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then by kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = id_and_text(read_corpus(spark, data_dir))
    found = find_personal_data(docs, train_span_model(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"))
