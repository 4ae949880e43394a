"""Personal data in texts: exact patterns, and further spans that a weakly supervised classifier accepts.

Four labelers vote on every candidate: its form, its check digits or numbers, a
gazetteer, and the words around it. Expectation-maximisation over the patterns of
votes estimates how reliable each labeler is, without labelled text; its
probabilities train a logistic regression that decides on the candidates. Spans
of the exact patterns always stay. All of it is SQL functions and MLlib.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartpulse.session import run_folder

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("form", "numbers", "gazetteer", "context")
AROUND = 40
MATCH = "struct<kind:string,exact:boolean,nth:int,gap:int,found:string,before:string,after:string>"

# Possessive repeats and look-behinds keep the matches of the plain patterns but never read a run of characters twice.
# A run of digits is a card only with 14 to 19 of them, which its pattern states at once.
EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Looser forms: written-out addresses, numbers that stand right beside others, numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:[\[({]\x20?(?:at|AT)\x20?[\])}]|@)\x20?[A-Za-z0-9-]++"
             r"(?:(?:\.|\x20?[\[({]\x20?(?:dot|DOT)\x20?[\])}]\x20?)[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([\x20._-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z])",
}
# Gazetteers: common endings of mail hosts, first digits of card issuers, country calling codes.
KNOWN = {
    "email": r"(?i)[.\])} ](com|org|net|edu|gov|info|io|eu|de|fr|es|it|nl|pl|tr|uk|us|ch|at|be|ca|au|br|mx|jp|in|ru)$",
    "ip": r"^(?!0+\.|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|36|38|6011|65|35)",
    "phone": r"^\+?(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
# Words that announce such data, and words that announce other numbers.
ANNOUNCING = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|kontakt|courriel|correo|escribe)\b",
    "ip": r"(?i)\b(ip|address|server|host|login|client|adresse|servidor|serveur)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|debit|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|fax|mobile|cell|telefon|anruf|appeler|llame)\b",
}
OTHER_NUMBERS = r"(?i)\b(version|build|release|isbn|order|invoice|ticket|serial|sha|commit|section|figure|rechnung|facture|pedido)\b"


def matches(kind: str, pattern: str, exact: bool) -> Column:
    """All matches of a pattern in ``text``: the gap before each, and what stands around it."""
    found, gaps = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
    # Zipped first, so that the arrays are built once a text and not once a match; a last gap has no match after it.
    rows = F.arrays_zip(found.alias("found"), gaps.alias("gap"), F.slice(gaps, F.lit(2), F.lit(1 << 30)).alias("next"))
    rows = F.filter(rows, lambda m: m["found"].isNotNull())
    listed = F.transform(rows, lambda m, k: F.struct(
        F.lit(kind).alias("kind"), F.lit(exact).alias("exact"), k.alias("nth"), F.length(m["gap"]).alias("gap"), m["found"].alias("found"),
        F.right(m["gap"], F.lit(AROUND)).alias("before"), F.left(m["next"], F.lit(AROUND)).alias("after")))
    return F.when(F.col("text").rlike(pattern), listed).otherwise(F.array().cast(f"array<{MATCH}>"))  # most texts have none


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    back = F.reverse(digits)

    def term(k: Column) -> Column:
        digit = F.substring(back, k, F.lit(1)).cast("int")
        return F.when(k % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, k: total + term(k)) % 10 == 0


def by_kind(**of: Column) -> Column:
    """A column that depends on ``kind``; NULL for kinds not given."""
    out = F.lit(None)
    for kind, value in of.items():
        out = F.when(F.col("kind") == kind, value).otherwise(out)
    return out


def vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def with_votes(found: DataFrame) -> DataFrame:
    """Add whether a match is ``valid`` for its exact pattern, and the labelers' votes (1, 0, -1)."""
    digits = F.regexp_replace("found", "[^0-9]", "")
    n = F.length(digits)
    octets = F.col("found").rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
    luhn = F.when((F.col("kind") == "card") & n.between(14, 19), passes_luhn(digits)).otherwise(F.lit(False))
    around = F.concat_ws(" ", "before", "after")
    form = by_kind(email=F.col("found").rlike(r"[.\])} ][A-Za-z]{2,}$"), ip=octets | F.col("found").contains(":"), card=n.between(14, 19), phone=n.between(10, 15))
    known = by_kind(**{k: F.when(F.lit(k) == "card", digits).otherwise(F.col("found")).rlike(p) for k, p in KNOWN.items()})
    announced = by_kind(**{k: around.rlike(p) for k, p in ANNOUNCING.items()})
    return found.withColumn("valid", F.col("exact") & by_kind(email=F.lit(True), ip=octets, card=luhn, phone=n.between(10, 15))) \
        .withColumn("form", vote(form, ~form)) \
        .withColumn("numbers", by_kind(email=F.lit(0), ip=vote(F.lit(False), F.col("found").rlike(r"^[0-9](\.[0-9]){3}$")),
                                       card=vote(luhn, ~luhn), phone=vote(F.col("found").startswith("+"), n < 10))) \
        .withColumn("gazetteer", vote(known, ~known)) \
        .withColumn("context", vote(announced, around.rlike(OTHER_NUMBERS)))


def reliabilities(counts: dict[tuple, int], rounds: int = 100) -> dict[tuple, float]:
    """Probability of each pattern (kind, votes...) to be personal data, by expectation-maximisation.

    Given the truth, labelers of a kind vote independently; how often each says
    yes, no or nothing in either case is estimated. It starts from the balance of votes.
    """
    found = {p: 1 / (1 + math.exp(-sum(p[1:]))) for p in counts}
    for _ in range(rounds):
        weight: dict[tuple, float] = {}
        for p, n in counts.items():
            for truth, share in ((1, found[p]), (0, 1 - found[p])):
                for key in [(p[0], truth), *((p[0], truth, k, v) for k, v in enumerate(p[1:]))]:
                    weight[key] = weight.get(key, 0) + n * share
        for p in counts:
            odds = [math.log(weight[p[0], truth] + 1)
                    + sum(math.log((weight.get((p[0], truth, k, v), 0) + 1) / (weight[p[0], truth] + 3)) for k, v in enumerate(p[1:]))
                    for truth in (1, 0)]
            found[p] = 1 / (1 + math.exp(max(-50, min(50, odds[1] - odds[0]))))
    return found


def features() -> Column:
    """A candidate's votes and surroundings, apart for each kind."""
    signs = [*(F.col(c) == v for c in LABELERS for v in (1, -1)), F.col("before").rlike(r"[\p{L}\p{N}]$"),
             F.col("after").rlike(r"^[\p{L}\p{N}]"), F.col("found").rlike(r"[ ()-]"), F.lit(True)]
    return F.array(*(F.when((F.col("kind") == kind) & sign, 1.0).otherwise(0.0) for kind in KINDS for sign in signs))


def accepted(candidates: DataFrame, least: float) -> DataFrame:
    """Add ``chosen``: the classifier, trained on what the labelers agree on, gives a candidate at least that probability."""
    votes = candidates.where("kind is not null").groupBy("kind", *LABELERS).count().collect()  # at most 4 * 3**4 rows
    belief = reliabilities({tuple(r)[:-1]: r["count"] for r in votes})
    if not belief:
        return candidates.withColumn("chosen", F.lit(False))
    name = F.concat_ws(" ", "kind", *LABELERS)
    probability = F.create_map(*(F.lit(x) for p, share in belief.items() for x in (" ".join(map(str, p)), share)))[name]
    rows = candidates.where("kind is not null").select(features().alias("f"), probability.alias("p")) \
        .groupBy("f", "p").count().withColumn("label", F.explode(F.array(F.lit(1.0), F.lit(0.0)))) \
        .select(array_to_vector("f").alias("features"), "label", (F.col("count") * F.abs(1 - F.col("label") - F.col("p"))).alias("weight"))
    total = sum(r["count"] for r in votes)
    model = LogisticRegression(weightCol="weight", regParam=1 / (10 + total), standardization=False, maxIter=50).fit(rows)
    score = model.transform(candidates.withColumn("features", array_to_vector(features())))
    return score.withColumn("chosen", vector_to_array("probability")[1] >= least)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Spans of mail addresses, IP addresses, payment cards and phone numbers in every text.

    Returns ``id`` and ``spans``: an array of (start, order, kind, stop, exact,
    found) in order of start and then kind (``KINDS``). Offsets count code points
    from 0; ``stop`` is exclusive. ``exact`` spans match a fixed pattern and its
    check: addresses of four numbers up to 255, cards of 14 to 19 digits with a
    valid check digit, international phone numbers of 10 to 15 digits. Others
    were chosen by the classifier with a probability of ``least`` or more, and
    overlap no exact span. Null texts count as empty. Rows that repeat both id
    and text give one row; other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "personal-data")
    text = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    every = F.concat(*(matches(k, p, exact) for exact, patterns in ((True, EXACT), (False, LOOSE)) for k, p in patterns.items()))
    found = text.select("id", "hash", F.explode_outer(every).alias("m")).select("id", "hash", "m.*").distinct()
    in_order = Window.partitionBy("id", "hash", "kind", "exact").orderBy("nth")
    stop = F.sum(F.col("gap") + F.length("found")).over(in_order)
    with_votes(found.withColumn("stop", stop).withColumn("start", F.col("stop") - F.length("found"))).write.parquet(f"{folder}/candidates")
    chosen = accepted(spark.read.parquet(f"{folder}/candidates"), least)

    before = Window.partitionBy("id", "hash").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("id", "hash").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    free = (F.coalesce(F.max(F.when(F.col("valid"), F.col("stop"))).over(before), F.lit(0)) <= F.col("start")) \
        & F.coalesce(F.min(F.when(F.col("valid"), F.col("start"))).over(after) >= F.col("stop"), F.lit(True))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", order.alias("order"), "kind", "stop", F.col("valid").alias("exact"), "found")
    return chosen.withColumn("free", free).groupBy("id", "hash").agg(
        F.array_sort(F.collect_set(F.when(F.col("valid") | (~F.col("exact") & F.col("chosen") & F.col("free")), span))).alias("spans")).drop("hash")


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data of every document: number and digest of the exact spans, and all spans as text."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    exact = F.filter("spans", lambda s: s["exact"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kind(kind: str) -> Column:
        return F.filter(exact, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
