"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Everything runs as DataFrame expressions. A scan keeps, per kind, the matches of a pattern and the
lengths and edges of the text between them, so positions are running sums and no text is stored.
Matches that pass their kind's check are base spans. All matches are candidates, and labelers vote
on each: its pattern, a gazetteer of known parts, the words before it and its surroundings. An
expectation-maximisation over the counts of each vote pattern estimates how reliable each labeler
is. Its posteriors train a logistic span classifier, which adds candidates that are not base spans.
Only counts by vote and feature pattern (at most a few hundred rows) reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.staging import staged
from courtside.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

#: One linear pass each: a run of characters that failed from its start is not tried from within.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "hidden email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]++"
                    r"(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]++)++",
}
#: What a text must hold for its pattern to be tried.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]",
          "hidden email": r"[\[(](?:at|AT)[\])]"}
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

#: Gazetteer: top-level domains, card issuers' first digits, and number prefixes of telephone plans.
DOMAINS = r"(?i)(?:\.|\bdot[\])]?\x20?)(?:com|net|org|edu|gov|info|io|de|fr|es|it|nl|uk|eu|us|ca|ch|at)$"
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|35|6011|64[4-9]|65)"
DIALLED = r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|0[1-9]|\(?[2-9][0-9]{2}\)?[\x20-])"
#: Words before a span that speak for its kind, and for any kind those that speak against it.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|login from|adresse)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|karte|tarjeta|carte)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|telefon|teléfono|téléphone|móvil)\b",
}
COUNTER_CUES = r"(?i)\b(?:order|invoice|isbn|issn|version|sha|hash|token|key|id|no|ref|part|serial)\b|=\s*[\"']?$"
VOTES = ("by_pattern", "by_gazetteer", "by_context", "by_surroundings")
FEATURES = ("shape", "checked", "cue", "edges")


def _scanned(text: Column, name: str) -> Column:
    return F.when(text.rlike(NEEDED[name]), F.regexp_extract_all(text, F.lit(PATTERNS[name]), F.lit(0)))


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row of ``docs``: a row number, the id, and by pattern the matches and the text between them."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("*", *[_scanned(F.col("text"), name).alias(name) for name in PATTERNS])

    def between(name: str) -> Column:
        pieces = F.split("text", PATTERNS[name], -1)
        edges = F.transform(pieces, lambda p: F.struct(F.char_length(p).alias("size"), F.right(p, F.lit(40)).alias("before"),
                                                       F.left(p, F.lit(1)).alias("after")))
        return F.when(F.size(name) > 0, F.struct(F.lit(name).alias("pattern"), F.col(name).alias("hits"), edges.alias("gaps")))

    found = F.array_compact(F.array(*[between(name) for name in PATTERNS]))
    return staged(rows.select("row", "id", found.alias("found")), "personal-data-scan")


def _luhn(digits: Column) -> Column:
    """Whether the digits' checksum is a multiple of ten: every second from the right counts doubled."""
    plain = F.split(F.reverse(digits), "")
    value = F.transform(plain, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.translate(d, "123456789", "246813579").cast("int")))
    return F.aggregate(value, F.lit(0), lambda total, v: total + v) % 10 == 0


def _candidates(scan: DataFrame) -> DataFrame:
    """One row per match: row, kind, start, end, base, votes and features."""
    hits = scan.select("row", F.explode("found").alias("f")).select(
        "row", F.col("f.pattern").alias("pattern"), F.posexplode(F.arrays_zip("f.hits", "f.gaps", F.expr("slice(f.gaps, 2, size(f.gaps))").alias("next"))))
    hits = hits.filter("col.hits is not null").select(
        "row", "pattern", "pos", F.col("col.hits").alias("hit"), F.col("col.gaps.size").alias("gap"),
        F.col("col.gaps.before").alias("before"), F.col("col.next.after").alias("after"))
    order = Window.partitionBy("row", "pattern").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    size = F.char_length("hit")
    hits = hits.withColumn("end", F.sum(F.col("gap") + size).over(order)).withColumn("start", F.col("end") - size)

    digits = F.regexp_replace("hit", "[^0-9]", "")
    count = F.length("digits")
    pattern = F.col("pattern")
    hits = hits.withColumn("digits", digits)
    checked = (F.when(pattern == "email", True).when(pattern == "ip", F.col("hit").rlike(OCTETS))
               .when(pattern == "card", F.when(count.between(12, 19), _luhn(F.col("digits"))).otherwise(False))
               .when(pattern == "phone", count.between(9, 15)).otherwise(False))
    kind = (F.when(pattern == "hidden email", "email")
            .when((pattern == "card") & count.between(9, 11), "phone").otherwise(pattern))
    hits = hits.select("row", "start", "end", "hit", "digits", "before", "after", pattern, kind.alias("kind"),
                       checked.alias("base")).filter("base or pattern <> 'card' or length(digits) between 9 and 19")

    spoken = F.when(F.col("before").rlike(COUNTER_CUES), -1)
    for name, words in CUES.items():
        spoken = spoken.when((F.col("kind") == name) & F.col("before").rlike(words), 1)
    known = (F.when(F.col("kind") == "email", F.col("hit").rlike(DOMAINS)).when(F.col("kind") == "card", F.col("digits").rlike(ISSUERS))
             .when(F.col("kind") == "phone", F.col("hit").rlike(DIALLED)).otherwise(~F.col("hit").rlike(r"^0*(?:0|127|255)\.")))
    embedded = F.col("before").rlike(r"[\p{L}0-9_=/\"'#]$") | F.coalesce(F.col("after"), F.lit("")).rlike(r"^[\p{L}0-9_=/\"']")
    grouped = F.col("hit").rlike(r"^\(?[0-9]{3}\)?[\x20-][0-9]{3}[\x20-][0-9]{3,4}$|^[0-9]{4}(?:[\x20-][0-9]{4}){2,3}$")
    return hits.select(
        "row", "start", "end", "kind", "base",
        F.when(F.col("base"), 1).when(F.col("pattern") == "hidden email", 1)
        .when((F.col("kind") == "phone") & grouped, 1).otherwise(-1).alias("by_pattern"),
        F.when(known, 1).otherwise(-1).alias("by_gazetteer"), spoken.otherwise(0).alias("by_context"),
        F.when(embedded, -1).otherwise(0).alias("by_surroundings"),
        F.concat_ws(" ", "kind", "pattern", F.when(grouped, "grouped").otherwise("plain")).alias("shape"),
        F.concat_ws(" ", "kind", F.col("base").cast("string")).alias("checked"),
        F.concat_ws(" ", "kind", spoken.otherwise(0).cast("string")).alias("cue"),
        embedded.cast("string").alias("edges"))


def labeler_posteriors(patterns: list[Row], rounds: int = 50) -> dict[tuple, float]:
    """P(personal data) for each (kind, votes), by expectation-maximisation over their counts.

    A labeler's vote (1, 0 or -1) has a distribution among true spans and one among others. Both
    start from labelers that are right in four of five votes, the pattern in nineteen of twenty.
    """
    posterior: dict[tuple, float] = {}
    for kind in {r["kind"] for r in patterns}:
        rows = [(tuple(r[v] for v in VOTES), r["n"]) for r in patterns if r["kind"] == kind]
        right = {v: 0.95 if v == "by_pattern" else 0.8 for v in VOTES}
        start = {(v, vote, truth): 0.2 if not vote else 0.8 * (right[v] if (vote > 0) == truth else 1 - right[v])
                 for v in VOTES for vote in (-1, 0, 1) for truth in (True, False)}
        chance, prior = dict(start), 0.5
        for _ in range(rounds):
            seen: dict[tuple, float] = defaultdict(float)
            total = {True: 0.0, False: 0.0}
            for votes, n in rows:
                weight = {truth: (prior if truth else 1 - prior) * math.prod(chance[v, x, truth] for v, x in zip(VOTES, votes))
                          for truth in (True, False)}
                share = weight[True] / (weight[True] + weight[False])
                posterior[kind, votes] = share
                for truth, part in ((True, share * n), (False, (1 - share) * n)):
                    total[truth] += part
                    for v, x in zip(VOTES, votes):
                        seen[v, x, truth] += part
            # the start counts as twenty votes, so that a kind with few candidates keeps its meaning
            chance = {k: (seen[k] + 20 * start[k]) / (total[k[2]] + 20) for k in start}
            prior = (total[True] + 1) / (total[True] + total[False] + 2)
    return posterior


def fit_span_classifier(patterns: list[Row], posterior: dict[tuple, float], steps: int = 400) -> dict[tuple[str, str], float]:
    """Logistic weights by (feature, value), from feature patterns with their posteriors and counts."""
    rows = [([(f, r[f]) for f in FEATURES], posterior[r["kind"], tuple(r[v] for v in VOTES)], r["n"]) for r in patterns]
    weights: dict[tuple[str, str], float] = {x: 0.0 for found, _, _ in rows for x in found}
    for _ in range(steps):
        slope, size = dict.fromkeys(weights, 0.0), dict.fromkeys(weights, 1.0)
        for found, truth, n in rows:
            error = n * (truth - 1 / (1 + math.exp(-sum(weights[x] for x in found))))
            for x in found:
                slope[x] += error
                size[x] += n
        weights = {x: w + (slope[x] - 0.01 * w) / size[x] for x, w in weights.items()}
    return weights


def personal_data_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        least: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """All rows of ``docs`` as (row, id), and their spans as (row, kind, start, end, base).

    Positions count code points, the end is exclusive. Base spans are always there; others are added
    from a probability of ``least`` where they overlap no base span. A null text counts as empty,
    repeated rows are searched each on their own, and other columns are ignored.
    """
    scan = _scan(docs, id_col, text_col)
    found = staged(_candidates(scan), "personal-data-candidates")
    patterns = found.groupBy("kind", *VOTES, *FEATURES).agg(F.count("*").alias("n")).collect()
    weights = fit_span_classifier(patterns, labeler_posteriors(patterns))
    score = F.lit(0.0)
    for feature in FEATURES:
        known = [x for (name, value), w in weights.items() if name == feature for x in (F.lit(value), F.lit(w))]
        score = score + (F.coalesce(F.create_map(*known)[F.col(feature)], F.lit(0.0)) if known else 0.0)
    likely = found.filter(~F.col("base") & (score >= math.log(least / (1 - least)))).select("row", "kind", "start", "end", "base")
    base = found.filter("base").select("row", "kind", "start", "end", "base")
    both = base.unionByName(likely)
    # a span is added if it begins after every base span and every added one before it has ended, and before the next
    before = Window.partitionBy("row").orderBy("start", F.desc("base")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", F.desc("base")).rowsBetween(1, Window.unboundedFollowing)
    free = (F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(F.col("base"), F.col("start"))).over(after), F.col("end")) >= F.col("end"))
    spans = both.withColumn("free", free).filter("base or free").drop("free")
    return scan.select("row", "id"), spans


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    rows, spans = personal_data_spans(read_table(spark, root, "documents"))
    number = F.create_map(*[x for i, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(i))])[F.col("kind")]
    per_row = spans.groupBy("row").agg(
        *[F.count(F.when((F.col("kind") == kind) & F.col("base"), 1)).alias(f"n_{kind}") for kind in KINDS],
        F.sort_array(F.collect_list(F.struct("start", number.alias("number"), "end", "kind", "base"))).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = F.coalesce("spans", F.expr("array()").cast(per_row.schema["spans"].dataType))
    return rows.join(per_row, "row", "left").select(
        F.col("id").alias("doc_id"), *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter(found, lambda s: s["base"])).cast("binary"), 256).alias("base_sha256"), listed(found).alias("spans"))
