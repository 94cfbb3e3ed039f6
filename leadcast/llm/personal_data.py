"""Personal data in texts, found and masked with Spark SQL functions alone.

Regular expressions propose spans. Checks on the value confirm them: digit counts, the Luhn
sum of card numbers, the mod-97 sum of bank accounts. Words nearby then move the score up,
which decides for patterns that are weak on their own, such as national id numbers.

For each kind a text is split at its matches, so values, their positions and the text around
them follow from two lists: the matches and the gaps between them. Patterns start only where
a run of their characters starts (or where the last match ended) and use possessive
quantifiers. So their time grows with the text's length, even on one endless word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.batches import unused_name

#: Spans below this score are dropped.
MIN_SCORE = 0.5
#: Characters before and after a span that are searched for context words.
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3


#: Countries by the length of their account numbers (IBAN), spaces not counted.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """Exactly as long as the country's numbers are, so that a word after a number is not taken for its end."""
    def body(length: int) -> str:
        fours, rest = divmod(length - 4, 4)
        return rf"[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")

    forms = "|".join(f"(?:{countries.replace(' ', '|')}){body(n)}" for n, countries in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{forms})(?![A-Za-z0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """True if a digit string passes the Luhn check: every second digit from the right counts double."""
    values = F.reverse(F.split(digits, ""))
    double = F.transform(values, lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(double, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """True if an account number (IBAN) leaves remainder 1 modulo 97, its first four characters moved last."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), "")
    values = F.transform(moved, lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _address_valid(value: Column) -> Column:
    """Four parts of at most 255. Leading zeros do not count, so long parts stay comparable."""
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) < 3) | (F.length(p) == 3) & (p <= "255"))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` must occur in a text before its pattern is tried."""

    name: str
    pattern: str
    hint: str
    valid: object
    score: float
    context: str


#: In the order that breaks ties of position. The first four are reported on form alone.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), 0.7, "mail|contact"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", ".", _address_valid, 0.6, "address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "",
         lambda v: F.length(_digits(v)).between(12, 19) & luhn_valid(_digits(v)), 0.6, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: F.length(_digits(v)).between(9, 15), 0.6,
         "phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), "", mod97_valid, 0.6, "iban|account|bank|transfer"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", lambda v: F.lit(True), 0.3,
         "social security|ssn|tax id|identity"),
]
FORM_KINDS = [k.name for k in KINDS[:4]]


def _with_matches(df: DataFrame, kind: Kind, text: str, found: str, gaps: str) -> DataFrame:
    """Add the list of a kind's matches and the list of gaps around them (null if none match)."""
    whole = F.col(text)
    tried = F.when(F.contains(whole, F.lit(kind.hint)), F.regexp_extract_all(whole, F.lit(kind.pattern), F.lit(0)))
    df = df.withColumn(found, tried)
    return df.withColumn(gaps, F.when(F.size(found) > 0, F.split(whole, kind.pattern, -1)))


def _scored(kind: Kind, found: Column, gaps: Column) -> Column:
    """Value and score of each match; the score is 0 if its check fails.

    The text around a match runs on through its neighbours of the same kind. It is joined from
    the nearest matches and gaps, each cut to the length that can matter, so that a long list
    takes no longer per match than a short one. Matches with neither letters nor digits between
    them form a list, and a context word near one of them counts for all.
    """
    reach = CONTEXT_CHARS // 2  # a match has two characters or more
    size = F.size(found)

    def last(c: Column) -> Column:
        return F.right(c, F.lit(CONTEXT_CHARS))

    def first(c: Column) -> Column:
        return F.left(c, F.lit(CONTEXT_CHARS))

    ends = F.zip_with(F.slice(gaps, F.lit(1), size), found, lambda gap, v: last(F.concat(last(gap), v)))
    starts = F.zip_with(found, F.slice(gaps, F.lit(2), size), lambda v, gap: first(F.concat(v, first(gap))))

    def mark(near: Column, value: Column, i: Column) -> Column:
        """x: check failed, n: no context word, c: context word; a bar goes before the first of a list."""
        earlier = F.slice(near["ends"], F.greatest(i - reach + 1, F.lit(1)), F.least(i, F.lit(reach)))
        later = F.slice(near["starts"], i + 2, F.lit(reach))
        before = last(F.concat(F.array_join(earlier, ""), last(F.get(gaps, i))))
        after = first(F.concat(first(F.get(gaps, i + 1)), F.array_join(later, "")))
        context = F.lower(F.concat_ws(" ", before, after)).rlike(kind.context)
        return F.concat(F.when((i == 0) | F.get(gaps, i).rlike(r"[\p{L}\p{N}]"), "|").otherwise(""),
                        F.when(~kind.valid(value), "x").when(context, "c").otherwise("n"))

    # as a lambda's argument, the neighbours are computed once per text and not once per match
    near = F.array(F.struct(ends.alias("ends"), starts.alias("starts")))
    marks = F.get(F.transform(near, lambda n: F.transform(found, lambda value, i: mark(n, value, i))), F.lit(0))
    lists = F.transform(F.split(F.array_join(marks, ""), r"\|"), lambda m: F.when(
        F.contains(m, F.lit("c")), F.translate(m, "n", "c")).otherwise(m))
    return F.zip_with(found, F.slice(F.split(F.array_join(lists, ""), ""), F.lit(1), size), lambda value, m: F.struct(
        value.alias("value"), F.when(m == "c", kind.score + CONTEXT_GAIN).when(m == "n", kind.score).otherwise(0.0)
        .alias("score")))


def _spans(order: int, kind: Kind, scored: Column, gaps: Column) -> Column:
    """Accepted spans of one kind: running totals of gap and match lengths give their positions.

    Totals run over parts of the matches first, since each step copies the list so far. So many
    matches in one text take little longer each than few.
    """
    steps = F.zip_with(scored, F.slice(gaps, F.lit(1), F.size(scored)), lambda s, gap: F.struct(
        F.length(gap).alias("gap"), F.length(s["value"]).alias("size"), s["score"].alias("score")))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,score:double>>")

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + s["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
                        (start + s["size"]).alias("end"), s["score"].alias("score"))
        return F.struct((start + s["size"]).alias("at"), F.when(s["score"] >= MIN_SCORE, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def cut(all_steps: Column) -> Column:
        part = F.ceil(F.sqrt(F.size(all_steps))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(all_steps), part), lambda first: F.slice(all_steps, first, part))

    def place(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda n, s: n + s["gap"] + s["size"]))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda found, n: F.concat(found, F.array(F.element_at(found, -1) + n)))
        return F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), lambda p, at: F.aggregate(
            p, F.struct(at.alias("at"), none.alias("spans")), step, lambda state: state["spans"])))

    # as lambda arguments, the steps and their parts are computed once per text
    return F.flatten(F.transform(F.transform(F.array(steps), cut), place))


def personal_data_spans(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """Add a column of spans (start, order, kind, end, score), sorted by start and then kind.

    Positions count code points; ends are exclusive. Kinds are searched independently, so
    spans of different kinds may overlap. Null and empty texts get an empty list.
    """
    columns = [c for c in docs.columns if c != into]
    parts = []
    for i, kind in enumerate(KINDS):
        found, gaps, scored = (unused_name(docs, f"{part}_{i}") for part in ("found", "gaps", "scored"))
        docs = _with_matches(docs, kind, text_col, found, gaps)
        docs = docs.withColumn(scored, F.when(F.size(found) > 0, _scored(kind, F.col(found), F.col(gaps))))
        parts.append(F.when(F.col(scored).isNotNull(), _spans(i, kind, F.col(scored), F.col(gaps))))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,score:double>>")
    return docs.select(*columns, F.array_sort(F.flatten(F.array(*[F.coalesce(p, none) for p in parts]))).alias(into))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each accepted span by its kind in capitals, such as ``<EMAIL>``.

    Kinds are masked one after the other, in order. All columns stay; null texts stay null.
    """
    columns = docs.columns
    for i, kind in enumerate(KINDS):
        found, gaps = (unused_name(docs, f"{part}_{i}") for part in ("found", "gaps"))
        docs = _with_matches(docs, kind, text_col, found, gaps)
        shown = F.transform(_scored(kind, F.col(found), F.col(gaps)), lambda s: F.when(
            s["score"] >= MIN_SCORE, f"<{kind.name.upper()}>").otherwise(s["value"]))
        pieces = F.zip_with(gaps, F.concat(shown, F.array(F.lit(""))), lambda gap, value: F.concat(gap, value))
        masked = F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(F.col(text_col))
        docs = docs.select(*[masked.alias(c) if c == text_col else c for c in columns])
    return docs


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the spans found by form, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    spans = personal_data_spans(docs).drop("text")

    def listed(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_form = F.filter("personal_data", lambda s: s["order"] < len(FORM_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return spans.select("doc_id", *[count(k) for k in FORM_KINDS], F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("personal_data")).alias("spans"))
