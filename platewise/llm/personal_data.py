"""Personal data in texts: exact formats by rule, looser ones chosen by boosted trees.

Everything runs as DataFrame operations on the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from platewise.llm.storage import stored

#: Formats that are personal data if they pass their test in ``_valid``. Possessive quantifiers and
#: the look-behinds only keep a search from trying every place within a long run again.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser formats that propose further spans.
PROPOSALS = {
    "number": r"(?<![0-9A-Za-z.+@-])\(?[0-9][0-9\x20().-]{5,}[0-9](?![0-9A-Za-z@])",
    "secret": r"(?<![0-9A-Za-z_-])[0-9A-Za-z_-]{16,}+",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+\x20?[\[(\x20]at[\])\x20]\x20?[A-Za-z0-9-]{1,64}+\x20?[\[(\x20]dot[\])\x20]\x20?[A-Za-z]{2,20}",
}
KINDS = [*RULES, *PROPOSALS]
#: A text without any of these characters, or words, cannot hold the format.
_NEEDS = {"email": "@", "phone": "+", "ip": ".", "address": "dot"}
#: Words shortly before a span that speak for personal data, the last ones against it.
_CUES = {"cue_mail": "mail|write|contact", "cue_call": "call|phone|tel|mobile|fax", "cue_pay": "card|visa|pay|account|iban",
         "cue_host": "host|server|address|login", "cue_key": "token|key|secret|password|passwd",
         "cue_sum": "commit|revision|checksum|digest|sha[0-9]|md5"}
_ASSIGNED = r"(?i)(?:token|key|secret|password|passwd)\s*[=:]\s*[\"']?$"

#: Made-up examples for (1) and against (0) each looser format, and what may stand before them. In
#: each copy, # becomes a digit, ~ a hexadecimal digit, ^ a letter or digit, % a small and $ a capital letter.
EXAMPLES = [
    ("number", 1.0, ["(###) ###-####", "###-###-####", "### ### ####", "###.###.####", "(0##) #### ####", "0## #######", "0## ########", "0#### ######", "0# ## ## ## ##", "1-###-###-####"],
     ["", "the ", "call ", "phone: ", "me at ", "tel. ", "tel ", "mobile "]),
    ("number", 0.0, ["20##-0#-1#", "19##-1#-2#", "2#.1#.20##", "0#.0#.19##", "19##-20##", "##.###.###", "# ### ###", "########", "##########", "############", "################",
                     "#### #### #### ####", "#.#.#.#.#.#.#", "3##.1##.#.#", "20##-0#-2# 1#", "978-#-##-######-#", "#######", "###.######"],
     ["", "on ", "order ", "of ", "number ", "card ", "call "]),
    ("address", 1.0, ["jo at example dot org", "jo.doe [at] example [dot] com", "info (at) example (dot) net", "m#^^ at mail## dot de", "a.b^^^^ [at] ^^^^^^ [dot] org"],
     ["", "to ", "write to ", "mail: ", "contact ", "is "]),
    ("address", 0.0, ["look at the dot there", "stare at that dot until", "aim at a dot near", "arrive at each dot then", "was at this dot before", "meet at one dot or"],
     ["", "to ", "write to ", "we ", "contact "]),
    ("secret", 1.0, ["^^^^^^^^^^^^^^^^", "^^^^^^^^^^^^^^^^^^^^", "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^", "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~", "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~", "sk_live_^^^^^^^^^^^^^^^^", "abcd####efgh####ijkl"],
                      ["token=", "key: ", "password = '", "secret=", "token = \"", "my password is ", "the key "]),
    ("secret", 0.0, ["internationalization", "some_long_variable_name", "----------------", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "well-known-and-long-word", "chapter_##_of_the_book",
                     "THE_NAME_OF_A_SETTING", "20##-0#-1#_1#-##-##", "################"], ["", "the ", "a ", "key = ", "token: ", "password="]),
    ("secret", 0.0, ["%" * 16, "%" * 20, "%" * 27, "%" * 40, "$" + "%" * 17, "$" + "%" * 24, "$" * 16, "$" * 22, "%%%%%-%%%%%%%-%%%%%%", "$%%%%%%-$%%%%%%%%%%"],
     ["", "the ", "a ", "key ", "token ", "password: "]),
    ("secret", 0.0, ["~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~", "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~"], ["commit ", "sha1 ", "revision ", "checksum: "]),
]
#: Copies of each example in each context, with other digits and letters.
COPIES = 12
#: Share of held-out selections that must be right at a kind's threshold.
PRECISION = 0.95


def _hits(text: Column, kind: str) -> Column:
    """Matches of a format with the length of the text before each and what stands around it."""
    pattern = (RULES | PROPOSALS)[kind]
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    before = F.transform(gaps, lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(32)).alias("before")))
    found = F.zip_with(hits, F.slice(before, 1, F.size(hits)), lambda h, b: F.struct(
        F.lit(kind).alias("kind"), h.alias("hit"), b["gap"].alias("gap"), b["before"].alias("before")))
    possible = text.contains(_NEEDS[kind]) if kind in _NEEDS else F.lit(True)
    return F.when(possible, found)


def _valid(kind: Column, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return (F.when(kind == "email", True)
            .when(kind == "ip", hit.rlike(rf"^{part}\.{part}\.{part}\.{part}$"))
            .when(kind == "card", F.length(digits).between(16, 19) & F.expr("luhn_check(regexp_replace(hit, '[^0-9]', ''))"))
            .when(kind == "phone", F.length(digits).between(8, 15))
            .otherwise(False))


def _features(candidates: DataFrame) -> tuple[DataFrame, list[str]]:
    count = lambda pattern: F.length(F.regexp_replace("hit", f"[^{pattern}]", "")).cast("double")
    columns = {
        "size": F.length("hit").cast("double"), "digits": count("0-9"), "lower": count("a-z"), "upper": count("A-Z"),
        "dots": count("."), "dashes": count("-"), "blanks": count(r"\x20"), "brackets": count("()"), "ats": count("@"), "pluses": count("+"),
        "groups": F.size(F.split("hit", "[^0-9A-Za-z]+")).cast("double"),
        "variety": F.size(F.array_distinct(F.split(F.substring("hit", 1, 64), ""))).cast("double"),
        "longest": F.array_max(F.transform(F.split("hit", "[^0-9A-Za-z]+"), F.length)).cast("double"),
        "zero": F.col("hit").rlike(r"^\(?0").cast("double"),
        "dated": F.col("hit").rlike(r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:[^0-9]|$)").cast("double"),
        "turns": F.length(F.regexp_replace(F.regexp_replace("hit", "[0-9]+", "9"), "[^9]", "")).cast("double"),
        "filler": F.lower("hit").rlike(r"\b(?:the|that|a|each|this|one)\b").cast("double"),
        "address": (F.col("kind") == "address").cast("double"), "secret": (F.col("kind") == "secret").cast("double"),
        "assigned": F.col("before").rlike(_ASSIGNED).cast("double"),
        "quoted": F.col("before").rlike("[\"']$").cast("double"),
        **{name: F.lower("before").rlike(words).cast("double") for name, words in _CUES.items()},
    }
    return candidates.withColumns(columns), list(columns)


def _examples(spark: SparkSession) -> DataFrame:
    """COPIES of every example after each of its contexts, the same in every run."""
    rows = [F.struct(F.lit(kind).alias("kind"), F.lit(form).alias("form"), F.lit(before).alias("before"), F.lit(label).alias("label"))
            for kind, label, forms, contexts in EXAMPLES for form in forms for before in contexts]
    letters = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def filled(mark: Column, place: Column) -> Column:
        reach = F.when(mark == "#", 10).when(mark == "~", 16).when(mark == "^", len(letters)).when(mark.isin("%", "$"), 26)
        first = F.when(mark == "%", 11).when(mark == "$", 37).otherwise(1)
        drawn = F.pmod(F.xxhash64("copy", "form", "before", place), reach)
        return F.when(reach.isNull(), mark).otherwise(F.substring(F.lit(letters), drawn.cast("int") + first, F.lit(1)))

    copies = spark.range(0, COPIES, 1, 1).select(F.col("id").alias("copy"), F.explode(F.array(*rows)).alias("e")).select("copy", "e.*")
    return copies.withColumn("hit", F.array_join(F.transform(F.split("form", ""), filled), ""))


def _chosen(candidates: DataFrame) -> DataFrame:
    """Proposed spans that the boosted trees take for personal data.

    The trees learn from EXAMPLES alone, so a span's fate depends on its format and context and
    never on what other documents hold. Each kind has its own threshold: the lowest at which
    PRECISION of the selections among the held-out quarter of its examples are right, and never
    below an even chance.
    """
    examples, names = _features(_examples(candidates.sparkSession))
    vector = VectorAssembler(inputCols=names, outputCol="features")
    sample = stored(vector.transform(examples).select("kind", "label", F.col("copy") % 4 == 0, "features")
                    .toDF("kind", "label", "held_out", "features").coalesce(1), "examples")
    model = GBTClassifier(maxIter=12, maxDepth=5, seed=3).fit(sample.where("NOT held_out"))
    chance = vector_to_array("probability")[1]
    steps = (model.transform(sample.where("held_out")).groupBy("kind", F.floor(chance * 50).alias("step"))
             .agg(F.sum("label").alias("right"), F.count("label").alias("all")).orderBy(F.desc("step")).collect())
    enough = F.lit(False)
    for kind in PROPOSALS:
        right, total, threshold = 0.0, 0, 1.0
        for row in (r for r in steps if r["kind"] == kind):
            right, total = right + row["right"], total + row["all"]
            if row["step"] >= 25 and right >= PRECISION * total:
                threshold = row["step"] / 50
        enough |= (F.col("kind") == kind) & (chance >= threshold)
    proposed = _features(candidates.where(F.col("kind").isin(*PROPOSALS) & ~F.col("inside")))[0]
    return model.transform(vector.transform(proposed)).where(enough).select("key", "kind", "start", "end")


def _text_spans(documents: DataFrame, text_col: str, keep: list[Column]) -> tuple[DataFrame, DataFrame]:
    """``keep`` with the text's key for every row, and the spans of every distinct text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    hits = F.concat(*(F.coalesce(_hits(text, k), F.array().cast(
        "array<struct<kind:string,hit:string,gap:int,before:string>>")) for k in KINDS))
    rows = stored(documents.select(*keep, F.md5(text).alias("key"), hits.alias("hits")), "matches")
    texts = rows.where(F.size("hits") > 0).groupBy("key").agg(F.first("hits").alias("hits"))
    each = texts.select("key", F.posexplode("hits").alias("n", "h")).select("key", "n", "h.*")
    order = Window.partitionBy("key", "kind").orderBy("n")
    each = (each.withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(order))
            .withColumn("start", F.col("end") - F.length("hit")).withColumn("valid", _valid(F.col("kind"), F.col("hit"))))
    along = Window.partitionBy("key").orderBy("start", "end")
    earlier = F.max(F.when(F.col("valid"), F.col("end"))).over(along.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(F.col("valid"), F.col("start"))).over(along.rowsBetween(1, Window.unboundedFollowing))
    inside = F.coalesce(earlier > F.col("start"), F.lit(False)) | F.coalesce(later < F.col("end"), F.lit(False))
    candidates = stored(each.withColumn("inside", inside), "candidates")
    spans = (candidates.where("valid").select("key", "kind", "start", "end", F.lit(True).alias("by_rule"))
             .union(_chosen(candidates).withColumn("by_rule", F.lit(False))))
    return rows.drop("hits"), spans


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text.

    One row per input row: ``id_col``, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` (spans that
    pass their rule), ``base_sha256`` (of those spans as ``kind:start:end``, joined by commas) and
    ``spans`` (the same with the kinds that the trees add). Positions are characters, the end
    exclusive; spans are sorted by kind and start.

    Equal texts are searched in place but scored once. Null and empty texts have no spans. Repeated
    rows and null ids keep their rows.
    """
    rows, spans = _text_spans(documents, text_col, [F.col(id_col)])
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(number.alias("number"), "start", F.concat_ws(":", "kind", "start", "end").alias("text"))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(spans), lambda s: s["text"]), ",")
    found = spans.groupBy("key").agg(
        *(F.count(F.when(F.col("by_rule") & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in RULES),
        F.sha2(joined(F.collect_list(F.when(F.col("by_rule"), span))), 256).alias("base_sha256"),
        joined(F.collect_list(span)).alias("spans"))
    return rows.join(found, "key", "left").select(
        id_col, *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in RULES),
        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def redact_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, such as ``[EMAIL]``.

    Overlapping spans become one, named for the first. All columns and rows stay.
    """
    _, spans = _text_spans(documents, text_col, [])
    along = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    reached = F.coalesce(F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = (spans.withColumn("from", reached).where(F.col("end") > F.col("from"))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "from", "kind"))).alias("_cuts")))
    text = F.col(f"row.`{text_col}`")
    # A span that begins within the one before only moves the end of the cut.
    pieces = F.transform("_cuts", lambda c: F.when(c["start"] >= c["from"], F.concat(
        F.substring(text, c["from"] + 1, c["start"] - c["from"]), F.lit("["), F.upper(c["kind"]), F.lit("]"))).otherwise(""))
    rest = F.substring(text, F.element_at("_cuts", -1)["end"] + 1, F.length(text))
    redacted = F.when(F.col("_cuts").isNull(), text).otherwise(F.concat(F.array_join(pieces, ""), rest))
    # As one column, a row keeps its own column names apart from those used here.
    rows = documents.select(F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("key"), F.struct("*").alias("row")).join(cuts, "key", "left")
    return rows.select(*((redacted if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in documents.columns))
