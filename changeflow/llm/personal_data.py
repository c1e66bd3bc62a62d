"""Personal data in texts: checked patterns, and boosted trees that judge what else looks like them."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.blocks import stored

#: Each match begins where a run of its characters begins, or where the last match ended, and possessive
#: repeats never give back characters. Both keep the search linear in very long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A sign without which a text has no match, and is not searched.
SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
#: High-recall generators: addresses written out, and any number in groups.
WIDE = {
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?+(?:@|\(at\)|\[at\]) ?+[A-Za-z0-9-]++(?:(?:\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]++)++",
    "number": r"(?<![0-9])[+(]?+[0-9](?:[\x20().-]{0,2}+[0-9]){6,24}+",
}
CONTEXT = 24
HINTS = r"(?i)phone|tel|call|mobile|fax|mail|contact|card|visa|account|reach|write"
#: The share of accepted candidates that must be right.
PRECISION = 0.95
#: Texts are searched in parts of about so many characters. See :func:`cut`.
PART = 1000
SPAN = "array<struct<start:int,kind_no:int,kind:string,end:int,found:string>>"


def _spans(text: Column, kind: str, number: int, pattern: str) -> Column:
    """All matches with their places in characters: what lies between them gives the places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"),
                        end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(pair["found"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], F.array(span))).cast(SPAN).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    digits = F.reverse(_digits(found))

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substring(digits, i, F.lit(1))) - 48
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(span: Column) -> Column:
    """Whether a match passes its kind's check."""
    size = F.length(_digits(span["found"]))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (F.when(span["kind"] == "ip", span["found"].rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(span["kind"] == "card", F.when(size.between(12, 19), _luhn(span["found"])).otherwise(False))
            .when(span["kind"] == "phone", size.between(9, 15)).otherwise(True))


def checked_spans(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers that pass their checks, by start and kind."""
    kinds = []
    for number, (kind, pattern) in enumerate(PATTERNS.items()):
        sign = text.contains(SIGNS[kind]) if SIGNS[kind] else F.lit(True)
        kinds.append(F.when(sign, F.filter(_spans(text, kind, number, pattern), _valid)).otherwise(F.array().cast(SPAN)))
    return F.array_sort(F.concat(*kinds))


def wide_spans(text: Column) -> Column:
    """What looks like personal data, overlapping or not."""
    sign = text.rlike(r"[0-9]|@|\(at\)|\[at\]")
    found = F.concat(*(_spans(text, kind, 4 + i, pattern) for i, (kind, pattern) in enumerate(WIDE.items())))
    return F.when(sign, found).otherwise(F.array().cast(SPAN))


def cut(plus: bool) -> str:
    """A pattern for the parts of a text. Parts end only where no match of any kind can go on.

    That is after a character that no kind holds, and at a space between two words. Where the text has no plus sign, it
    is also at a space between two addresses of digits: without the sign, a number that crosses it has six digits at most.
    """
    ends = [r"[^A-Za-z0-9._%+@()\[\]\x20-]", r"(?<=[A-Za-z])\x20(?=[A-Za-z0-9])", r"\z"]
    if not plus:
        ends.append(r"(?<=\.[0-9]{1,3})\x20(?=[0-9]{1,3}\.)")
    return rf"(?s).{{1,{PART}}}+.*?(?:{'|'.join(ends)})"


def in_parts(docs: DataFrame) -> DataFrame:
    """(row, parts): each row of ``docs``, and its text in parts of (at, before, text, checked).

    ``at`` is the part's place in the text, ``before`` what stands before it, and ``checked`` its checked spans. The time
    to place and compare spans grows with the square of their number, so it is done in each part by itself.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    pieces = F.when(F.length(text) <= PART, F.array(text)).when(
        text.contains("+"), F.regexp_extract_all(text, F.lit(cut(True)), F.lit(0))).otherwise(
        F.regexp_extract_all(text, F.lit(cut(False)), F.lit(0)))
    places = F.aggregate("pieces", F.array(F.lit(0)), lambda at, piece: F.concat(at, F.array(F.element_at(at, -1) + F.length(piece))))

    def part(piece: Column, i: Column) -> Column:
        before = F.when(i > 0, F.right(F.get("pieces", i - 1), F.lit(CONTEXT))).otherwise("")
        return F.struct(F.get("places", i).alias("at"), before.alias("before"), piece.alias("text"), checked_spans(piece).alias("checked"))

    return (docs.select(F.struct("*").alias("row"), pieces.alias("pieces")).select("*", places.alias("places"))
            .select("row", F.transform("pieces", part).alias("parts")))


def _context(part: Column, span: Column) -> tuple[Column, Column]:
    """The characters before a span, and the one after it."""
    text, start = F.concat(part["before"], part["text"]), span["start"] + F.length(part["before"])
    before = F.substring(text, F.greatest(start - CONTEXT + 1, F.lit(1)), F.least(start, F.lit(CONTEXT)))
    return before, F.substring(part["text"], span["end"] + 1, F.lit(1))


def _features(found: Column, before: Column, after: Column) -> list[Column]:
    """Format and context of a candidate as doubles; nothing here checks digits."""
    size, digits = F.length(found), F.length(_digits(found))
    return [c.cast("double") for c in (
        size, digits, digits / size, F.length(F.regexp_replace(found, "[^.]", "")), F.length(F.regexp_replace(found, r"[^\x20()-]", "")),
        found.contains("@"), found.startswith("+"), found.contains("("), before.rlike(HINTS),
        before.rlike(r"[\p{L}\p{N}=\"]$"), after.rlike(r"[\p{L}\p{N}=\"]"))]


def _notations(found: Column) -> Column:
    """A right candidate as it stands and as others write it: without the plus sign, or with the signs of an address as words."""
    words = F.replace(F.replace(found, F.lit("@"), F.lit(" (at) ")), F.lit("."), F.lit(" (dot) "))
    return F.when(found.startswith("+"), F.array(found, F.substring(found, 2, 99))).when(
        found.contains("@"), F.array(found, words)).otherwise(F.array(found))


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def _tree(node, features: Column) -> Column:
    """A decision tree as one expression, so that scoring stays a plain projection."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), features)).otherwise(
        _tree(node.rightChild(), features))


def _score(model: GBTClassificationModel, features: Column) -> Column:
    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights):
        total = total + weight * _tree(tree._call_java("rootNode"), features)
    return total


def fit_judge(found: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees for candidates, and the lowest score from which ``PRECISION`` of them are right.

    ``found`` comes from :func:`in_parts`. There are no labels for personal data: a candidate counts as right if a
    checked span overlaps it, and is then also taught in other notations. Other candidates count as wrong, but for
    those after a word like "phone": nobody knows about them, so they teach nothing. Every fifth candidate is kept from
    the trees to set the threshold; they learn from all others. Candidates with equal features count as one row with their
    number as its weight.
    """
    part, span = F.col("part"), F.col("span")
    seen = found.select(F.explode("parts").alias("part")).select("part", F.explode(wide_spans(part["text"])).alias("span"))
    before, after = _context(part, span)
    seen = seen.select(F.xxhash64(part["text"], "span").alias("id"), _overlaps(span, part["checked"]).cast("double").alias("label"),
                       span["found"].alias("found"), before.alias("before"), after.alias("after"))
    known = seen.where((F.col("label") > 0) | ~F.col("before").rlike(HINTS))
    notations = F.when(F.col("label") > 0, _notations(F.col("found"))).otherwise(F.array("found"))
    shown = known.select((F.pmod("id", F.lit(5)) > 0).alias("learn"), "label", "before", "after", F.explode(notations).alias("found"))
    x = F.array(*_features(F.col("found"), F.col("before"), F.col("after"))).alias("x")
    rows = stored(shown.groupBy("learn", "label", x).agg(F.count("*").cast("double").alias("n")), "span-candidates")
    rows = rows.select("learn", "label", "n", "x", array_to_vector("x").alias("features"))
    learn, test = rows.where("learn"), rows.where("NOT learn")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1, weightCol="n").fit(learn)
    scored = test.select("label", "n", F.round(_score(model, F.col("x")), 6).alias("score")).groupBy("score").agg(
        F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("score")).collect()
    right = n = 0
    lowest = None
    for row in scored:  # at most one row for each combination of leaves
        right, n = right + row["right"], n + row["n"]
        if right >= PRECISION * n:
            lowest = row["score"]
    return (model, lowest) if lowest is not None else None


def _judged(docs: DataFrame) -> DataFrame:
    """:func:`in_parts` with ``spans`` in each part: the checked ones and those that the trees accept."""
    found = in_parts(docs)
    judge = fit_judge(in_parts(docs.select("text")))

    def accepted(part: Column) -> Column:
        if judge is None:
            return part["checked"]
        model, lowest = judge
        more = F.filter(wide_spans(part["text"]), lambda s: ~_overlaps(s, part["checked"]) & (
            F.round(_score(model, F.array(*_features(s["found"], *_context(part, s)))), 6) >= lowest))
        return F.array_sort(F.concat(part["checked"], more))

    return found.select("row", F.transform("parts", lambda p: p.withField("spans", accepted(p))).alias("parts"))


def _whole(name: str) -> Column:
    """The spans of all parts, with their places in the whole text."""

    def moved(part: Column) -> Column:
        return F.transform(part[name], lambda s: s.withField("start", s["start"] + part["at"]).withField("end", s["end"] + part["at"]))

    return F.flatten(F.transform("parts", moved))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``checked`` and ``spans``: arrays of (start, kind_no, kind, end, found) by start.

    ``checked`` holds emails, IP addresses, card and phone numbers by pattern and checksum; ``spans``
    adds candidates that the trees accept and no checked span overlaps. Places count characters
    from 0, the end excluded. A null text counts as empty and has no span; columns with these two names are replaced.
    """
    return _judged(docs.drop("checked", "spans")).select("row.*", _whole("checked").alias("checked"), _whole("spans").alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, like ``<email>``. Null texts stay null."""

    def clean(part: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

        def add(state: Column, span: Column) -> Column:
            gap = F.substring(part["text"], state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            tag = F.when(span["start"] >= state["at"], F.concat(F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, tag).alias("out"))

        def rest(state: Column) -> Column:
            return F.concat(state["out"], F.substring(part["text"], state["at"] + 1, F.length(part["text"])))

        return F.when(F.size(part["spans"]) > 0, F.aggregate(part["spans"], start, add, rest)).otherwise(part["text"])

    text = F.when(F.col("row.text").isNotNull(), F.array_join(F.transform("parts", clean), ""))
    return _judged(docs).select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's numbers of checked spans by kind, a digest of them, and the list of all spans."""
    found = find_personal_data(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("checked")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
