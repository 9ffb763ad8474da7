"""Personal data: fixed formats, and identifiers found by bootstrapped context.

Emails, IP addresses, payment cards and phone numbers are matched by format.
Other identifiers have no format of their own but a telling label before them,
as in ``token = "..."`` or ``Bearer ...``.  Such labels are learned from the corpus.  Values that
look like credentials are the seeds; a label's confidence is the share of its
distinct values that are trusted, and a value found under a confident label is
trusted under every other label.  After a few rounds over the graph of labels
and values, all values under confident labels are reported, whatever they look
like.  Seeds are reported under any label, so they do not depend on the corpus.

Everything runs as Spark SQL expressions on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwash.llm.staging import staged

#: Kinds in the order in which equal starts are listed.  The lookbehinds and
#: possessive quantifiers keep the time linear and change no match.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Labels before a value of four or more characters, which is group 1: with a
#: separator, or a plain word before letters with digits.  A match ends where the
#: value starts, so that labels inside a value are found too.
LABELS = {
    "labelled": r"(?<![A-Za-z_])[A-Za-z_]{2,}+[0-9]*+[\"']?[\x20\t]*+[=:][\x20\t]*+[\"']?(?=([^\s\"',;]{4,}+))",
    "followed": r"(?<![A-Za-z_])[A-Za-z_]{2,}+[\x20\t]++[\"']?"
                r"(?=((?=[^\s\"',;0-9]*+[0-9])(?=[^\s\"',;A-Za-z]*+[A-Za-z])[^\s\"',;]{4,}+))",
}
#: Values that are seeds: long, and with a part that looks random.  That is an unbroken run of letters and digits
#: of 20 characters, or of 12 that changes between the two often.  Names, paths and slugs have shorter words.
CREDENTIAL = (r"^(?=[A-Za-z0-9+/_-]{20,}=*$)(?:.*[^A-Za-z0-9])?(?:(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{20}"
              r"|(?=[A-Za-z0-9]{12})[A-Za-z]*(?:[0-9]+[A-Za-z]+){3})")
NAMES = [*FORMATS, "secret"]


def _located(text: str, pattern: str, found: str) -> Column:
    """Matches in ``found`` with their first and last (exclusive) code points:
    the text between matches tells how far apart they lie."""
    pattern = pattern.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"""
        if(size({found}) = 0, array(), aggregate(
            zip_with({found}, slice(split({text}, '{pattern}'), 1, size({found})), (m, gap) -> struct(m, length(gap) AS gap)),
            struct(0 AS at, cast(array() AS array<struct<m: string, a: int, b: int>>) AS out),
            (s, x) -> struct(s.at + x.gap + length(x.m) AS at,
                             array_append(s.out, struct(x.m AS m, s.at + x.gap AS a, s.at + x.gap + length(x.m) AS b)) AS out),
            s -> s.out))""")


DIGITS = "regexp_replace(x.m, '[^0-9]', '')"
VALID = {
    "email": "true",
    "ip": r"forall(split(x.m, '[.]'), p -> cast(p AS double) <= 255)",
    "card": f"""length({DIGITS}) BETWEEN 14 AND 19 AND aggregate(
        transform(sequence(1, length({DIGITS})), i -> cast(substr({DIGITS}, -i, 1) AS int) * if(i % 2 = 0, 2, 1)),
        0, (s, d) -> s + if(d > 9, d - 9, d)) % 10 = 0""",
    "phone": f"length({DIGITS}) BETWEEN 10 AND 15",
}


def _joined(spans: str) -> Column:
    names = "array(" + ", ".join(f"'{n}'" for n in NAMES) + ")"
    return F.expr(f"array_join(transform({spans}, x -> concat({names}[x.kind], ':', x.a, ':', x.b)), ',')")


def format_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base``, the spans matched by format, and ``labelled``, the values
    that follow a label, to the columns of ``docs``.  NULL text is empty."""
    rows = docs.withColumn("__text", F.coalesce(F.col(text), F.lit("")))
    patterns = FORMATS | LABELS
    rows = rows.withColumns({f"__{k}": F.regexp_extract_all("__text", F.lit(p), F.lit(0)) for k, p in patterns.items()}
                            | {f"__{k}_values": F.regexp_extract_all("__text", F.lit(p), F.lit(1)) for k, p in LABELS.items()})
    rows = rows.withColumns({f"__{k}": _located("__text", p, f"__{k}") for k, p in patterns.items()})
    base = F.array_sort(F.concat(*(F.expr(
        f"transform(filter(__{k}, x -> {VALID[k]}), x -> struct(x.a AS a, {i} AS kind, x.b AS b))")
        for i, k in enumerate(FORMATS))))
    # A plain word is another label than the same word with a separator.  The
    # value of a URL parameter ends at the next parameter.
    labelled = F.concat(*(F.expr(f"""filter(zip_with(__{k}, __{k}_values, (x, v) -> struct(
        concat(lower(regexp_extract(x.m, '^[A-Za-z_]+', 0)), '{end}') AS label,
        split(v, '&[A-Za-z_]+=')[0] AS value, x.b AS a)), x -> length(x.value) >= 4)""")
        for k, end in (("labelled", ""), ("followed", " "))))
    return rows.withColumns({"base": base, "labelled": labelled}).drop(
        "__text", *(f"__{k}" for k in patterns), *(f"__{k}_values" for k in LABELS))


def confident_labels(values: DataFrame, *, rounds: int = 3, confidence: float = 0.8, support: int = 5) -> DataFrame:
    """Labels whose values are identifiers.

    ``values`` has ``label, value`` per mention.  A label needs ``support``
    distinct values and, smoothed by one untrusted value, a share of trusted
    ones of at least ``confidence``.  Returns ``label, score``.
    """
    graph = staged(values.groupBy("label", "value").agg(F.count("*").alias("n"))
                        .withColumn("seed", F.col("value").rlike(CREDENTIAL)))
    trusted = graph.withColumn("trust", F.col("seed"))
    for step in range(rounds):
        labels = staged(trusted.groupBy("label").agg(
            (F.sum(F.col("trust").cast("int")) / (F.count("*") + 1)).alias("score"), F.count("*").alias("values"))
            .where((F.col("score") >= confidence) & (F.col("values") >= support)).select("label", "score"))
        if step < rounds - 1:
            known = graph.join(labels, "label", "left_semi").select("value").distinct().withColumn("known", F.lit(True))
            trusted = graph.join(known, "value", "left").withColumn("trust", F.col("seed") | F.coalesce("known", F.lit(False)))
    return labels


def personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    Adds to the columns of ``docs``: ``base`` and ``spans``, arrays of
    ``(a, kind, b)`` in order of start: first code point, number of the kind in
    ``NAMES``, last code point (exclusive).  ``base`` holds matches by format
    alone.  NULL and empty texts have none.  Repeated rows are kept apart;
    columns of ``docs`` named like the new ones are replaced.
    """
    return with_learned(format_spans(docs, text))


def with_learned(found: DataFrame) -> DataFrame:
    """Turn ``labelled`` values into ``spans``: seeds, and values of the labels learned from all of them."""
    found = staged(found.withColumn("__row", F.monotonically_increasing_id()))
    values = found.select("__row", F.inline("labelled"))
    labels = confident_labels(values.select("label", "value"))
    chosen = (values.join(labels, "label", "left")
              .where(F.col("score").isNotNull() | F.col("value").rlike(CREDENTIAL)))
    learned = chosen.groupBy("__row").agg(F.collect_set(
        F.struct("a", F.lit(len(FORMATS)).alias("kind"), (F.col("a") + F.length("value")).alias("b"))).alias("__found"))
    # Of values inside each other, the outer one stays.
    learned = learned.select("__row", F.expr("""filter(__found, x -> NOT exists(__found,
        y -> y.a <= x.a AND x.b <= y.b AND y != x))""").alias("__learned"))
    fresh = "filter(__learned, x -> NOT exists(base, y -> y.a <= x.a AND x.b <= y.b))"
    spans = F.expr(f"if(__learned IS NULL, base, array_sort(concat(base, {fresh})))")
    return found.join(learned, "__row", "left").withColumn("spans", spans).drop("__row", "__learned", "labelled")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in brackets; overlapping spans by the first one's."""
    names = "array(" + ", ".join(f"'[{n.upper()}]'" for n in NAMES) + ")"
    clean = F.expr(f"""
        if(size(spans) = 0, `{text}`, aggregate(spans, struct(0 AS at, cast(array() AS array<string>) AS out),
            (s, x) -> if(x.a < s.at, struct(greatest(s.at, x.b) AS at, s.out AS out),
                struct(x.b AS at, array_append(array_append(s.out, substr(`{text}`, s.at + 1, x.a - s.at)), {names}[x.kind]) AS out)),
            s -> concat(array_join(s.out, ''), substr(`{text}`, s.at + 1))))""")
    return found.withColumn(text, clean).drop("base", "spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = format_spans(docs).drop("text")
    rows = with_learned(found)
    counts = {f"n_{k}": F.expr(f"cast(size(filter(base, x -> x.kind = {i})) AS long)") for i, k in enumerate(FORMATS)}
    return rows.select("doc_id", *(c.alias(k) for k, c in counts.items()),
                       F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
