"""Find credentials in text, including those that only their parts give away.

Strong patterns (assigned secrets, access ids, long hex strings) are always reported.
Weak candidates, such as a user name, a short password or a service address, are common in
harmless text.  They are reported only when complementary parts lie within the same scope
of characters, as the parts of one login do.  The link is an interval join: every part
looks up the nearest part of each other kind before and after it.  Everything is DataFrame
code; only the rows of parts are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.llm.frames import checkpointed, free_name

_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""

#: Strong patterns by kind, and the least length of the matched part that counts.
ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)" + _ASSIGNED + r"([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

# Most places of a text are inside words; one look at the letters there rules them out.
_EDGE = r"(?-i:(?<![a-z])|(?=[A-Z]))"

# A weak name starts a word, or follows an underscore (``DB_USER``) or small letters (``dbUser``).
_NAME = r"(?:(?<![\p{L}\p{N}])(?<!://)|(?-i:(?<=[a-z0-9])(?=[A-Z])))(?:pg)?"

# A secret goes on to a blank or quote, or to a separator before a blank, a tag or the next name.
_STOP = r"""(?:[\s"']|\z|[,;&<](?:[\s"'/]|\z|[\w.-]++\x20*+[:=>]))"""
_SECRET = r"""(?=[^\s"']{4})[^\s"',;&<]++(?:(?!""" + _STOP + r""")[,;&<][^\s"',;&<]*+)*+"""

# What comes before the password in an address; the pattern of secrets matches it too, and its length is taken off.
_LOGIN = r"""://[^\s:/?#@"'<>]*+:"""

#: Weak patterns by kind: identifiers, secrets and endpoints.  ``user:password@`` in an address is an
#: identifier and a secret.  Assigned secrets that the strong pattern covers to their end are left to it.
WEAK = {
    "identifier": "(?i)" + _EDGE + r"""(?:(?<=://)[^\s:/?#@"'<>]+(?=:[^\s/?#"'<>]+@)|""" + _NAME
                  + r"(?:user(?:[_\x20-]?(?:name|id))?|login|account|e-?mail|client[_-]?id|(?<!secret)(?<!secret[_-])access[_-]?key(?:[_-]?id)?)"
                  + _ASSIGNED + r"[A-Za-z0-9._@+-]{3,})",
    "weak_secret": "(?i)(?:" + _LOGIN + r"""[^\s/?#"'<>]+(?=@)"""
                   + r"|(?=[apst])(?<!://)(?:password|passwd|secret|token|api_?key)" + _ASSIGNED + r"(?![A-Za-z0-9+/_.=-]{8,}+" + _STOP + ")" + _SECRET
                   + r"|(?=[aps])(?:secret[_-]?(?:access[_-]?)?key|api-key|passphrase|passcode)" + _ASSIGNED + _SECRET
                   + "|(?=[apc])" + _EDGE + _NAME + r"(?:pass|pwd|pin|auth|private[_-]?key|credentials?)" + _ASSIGNED + _SECRET + ")",
    "endpoint": "(?i)" + _EDGE + r"(?:\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+|" + _NAME + r"(?:host(?:_?name)?|server|endpoint)" + _ASSIGNED + r"[A-Za-z0-9.:-]{4,})",
}

#: Order of kinds among spans that start together.
KINDS = ("assign", "access", "hex", *WEAK)

_SPANS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _spans(text: Column, kind: str, pattern: str, least: Column | None = None) -> Column:
    """All leftmost non-overlapping matches as spans in code points.

    Splitting at the pattern gives the text between the matches, so running lengths give
    their positions.  ``least`` says of each match whether it counts.  The start of an address
    before its password is no part of the span.
    """
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.transform(found, lambda m, i: F.struct(
        F.length(F.get(between, i)).cast("bigint").alias("gap"), F.length(m).cast("bigint").alias("size"),
        F.length(F.regexp_extract(m, "^" + _LOGIN, 0)).alias("lead"),
        (F.lit(True) if least is None else F.get(least, i)).alias("counts")))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPANS).alias("spans"))
    rank = KINDS.index(kind)

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        span = F.struct((begin + part["lead"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (begin + part["size"]).alias("end"))
        return F.struct((begin + part["size"]).alias("at"),
                        F.when(part["counts"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    matched = F.aggregate(parts, start, add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), matched).otherwise(F.array().cast(_SPANS))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak parts that complementary parts surround, as ``row_key, linked``.

    Parts are read once in each direction, so a text full of parts costs no more than its length.
    """
    role = (F.when(F.col("kind").isin("identifier", "access"), "identifier")
            .when(F.col("kind") == "endpoint", "endpoint").otherwise("secret"))
    parts = parts.withColumn("role", role)
    before = Window.partitionBy("row_key").orderBy("start", "rank", "end")
    after = Window.partitionBy("row_key").orderBy(F.desc("start"), F.desc("rank"), F.desc("end"))

    def near(kind: str) -> Column:
        of_kind = F.col("role") == kind
        gap_before = F.col("start") - F.last(F.when(of_kind, F.col("end")), ignorenulls=True).over(before)
        gap_after = F.last(F.when(of_kind, F.col("start")), ignorenulls=True).over(after) - F.col("end")
        return F.coalesce(gap_before <= scope, F.lit(False)) | F.coalesce(gap_after <= scope, F.lit(False))

    found = parts.select("row_key", "start", "rank", "kind", "end", "role",
                         *[near(kind).alias(f"near_{kind}") for kind in ("identifier", "secret", "endpoint")])
    complete = (F.when(F.col("role") == "identifier", F.col("near_secret"))
                .when(F.col("role") == "secret", F.col("near_identifier") | F.col("near_endpoint"))
                .otherwise(F.col("near_identifier") & F.col("near_secret")))
    return (found.filter(complete & F.col("kind").isin(*WEAK)).groupBy("row_key")
            .agg(F.collect_set(F.struct("start", "rank", "kind", "end")).alias("linked")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200) -> DataFrame:
    """Spans of credentials per row: ``<id>, row_key, base, linked``.

    ``base`` holds the strong spans and ``linked`` the weak ones with complementary parts
    within ``scope`` characters; both are sorted arrays of ``start, rank, kind, end`` in code
    points, end exclusive.  An assigned secret needs 8 characters or more.  Null and empty
    texts have none.  ``row_key`` identifies a row by id and text, so repeated rows get equal
    results and rows that share an id do not mix.  Other columns are not returned.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    values = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 8)
    strong = F.concat(_spans(text, "assign", ASSIGN, values), _spans(text, "access", ACCESS), _spans(text, "hex", HEX))
    weak = F.concat(*[_spans(text, kind, pattern) for kind, pattern in WEAK.items()])
    scanned = checkpointed(docs.select(
        F.col(id_col), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row_key"),
        F.sort_array(strong).alias("base"), weak.alias("weak")))
    parts = (scanned.filter(F.size("weak") > 0).dropDuplicates(["row_key"])
             .select("row_key", F.inline(F.concat("base", "weak"))))
    linked = _linked(parts, scope)
    return (scanned.join(linked, "row_key", "left")
            .select(id_col, "row_key", "base", F.coalesce(F.sort_array("linked"), F.array().cast(_SPANS)).alias("linked")))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = 200,
                   mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every credential in the text replaced by ``mark``; addresses stay.

    Rows, columns and their order are kept; texts without credentials do not change, null texts included.
    """
    key, spans = free_name(docs, "row_key"), free_name(docs, "secret_spans")
    cut = F.sort_array(F.concat("base", F.filter("linked", lambda s: s["kind"] != "endpoint")))
    found = (find_secrets(docs, id_col, text_col, scope).select(F.col("row_key").alias(key), cut.alias(spans))
             .filter(F.size(spans) > 0).dropDuplicates([key]))
    text = F.col(text_col)

    def replace(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], kept, F.lit(mark))).otherwise(done["out"]).alias("out"))

    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, begin, replace, lambda done: F.concat(
        done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return (docs.withColumn(key, F.xxhash64(F.col(id_col), text)).join(found, key, "left")
            .select(*[F.when(F.col(spans).isNull(), text).otherwise(rest).alias(c) if c == text_col else F.col(c) for c in docs.columns]))
