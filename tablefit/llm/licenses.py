"""Licence texts and notices, found by the digest of their canonical form.

Case, punctuation, line breaks, copyright statements and equivalent spellings
don't change a licence. With all of them normalised, a text equals a known licence exactly
when their digests are equal, so one hash join finds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.license_texts import LICENSE_TEXTS
from tablefit.session import table_path

# Spellings that licence matching treats as equal; the right one is kept.
EQUIVALENT = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "organisation": "organization",
    "fulfil ": "fulfill ",
    "https": "http",
    "per cent": "percent",
}
# A copyright statement starts with the word or sign and a year, a placeholder or "(c)" ...
CLAIM = r"(?i)\bcopyright\s*(?:©|\(c\))|(?:\bcopyright|©|\(c\))[\s\[<{]*(?:\d{4}|yyyy|year)\b"
# ... and goes on with the holders' names. These words join the parts of a name, in small letters too.
JOINING = (
    "a affiliates and as at author authors behalf by contributor contributors copyright da de del den der des developers di do dos du e et"
    " for from holder holders in its la le maintainers members name of on or other others owner present project s subsidiaries"
    " team the to und van von y"
)
# These begin the title or the wording of a licence, or show that a condition is being stated.
WORDING = (
    r"permission|redistribution|everyone\s+is|licensed\s+under|released\s+under|all\s+rights\s+reserved"
    r"|this\s+(?:software|program|library|work|file)"
    r"|(?:the\s+)?(?:mit|isc|zlib|apache|mozilla\s+public|gnu\s+(?:\S+\s+)?general\s+public)\s+license|creative\s+commons\s+legal"
)
CONDITION = (
    "allowed are be can cannot except excluded forbidden is may must never no not only permitted prohibited required reserved"
    " restricted shall should unless use used without"
)
# A full stop ends the statement, but for those of initials and of these short forms.
SHORT_FORMS = r"\p{L}|inc|ltd|corp|co|llc|jr|sr|dr|st|univ|dept"
SENTENCE_END = rf"(?i:(?<!\b(?:{SHORT_FORMS}))[.;!](?=\s))"
STARTS = rf"(?<!\S)\W{{0,3}}(?i:{WORDING}|(?:{CONDITION.replace(' ', '|')})\b)"
SMALL_WORD = rf"(?<!\S)(?!(?:{JOINING.replace(' ', '|')})\b)\p{{Ll}}[\p{{L}}'’-]*+(?=[.,;:!]*(?:\s|$))"
NAME_ENDS = rf"{SENTENCE_END}|{STARTS}|{SMALL_WORD}"
# In a text without capitals small letters say nothing.
NAME_ENDS_UNCASED = rf"{SENTENCE_END}|{STARTS}"


def without_claims(text: Column) -> Column:
    """A text without its copyright statements.

    Names may have any length and be wrapped anywhere. What follows the names
    stays, so a condition put beside a statement makes a text another one.
    """
    parts = F.split(text, CLAIM)
    uncased = text == F.lower(text)

    def after_names(part: Column, place: Column) -> Column:
        end = F.when(uncased, F.regexp_instr(part, F.lit(NAME_ENDS_UNCASED))).otherwise(
            F.regexp_instr(part, F.lit(NAME_ENDS))
        )
        return F.when(place == 0, part).when(end == 0, F.lit("")).otherwise(F.substr(part, end))

    return F.when(text.rlike(CLAIM), F.array_join(F.transform(parts, after_names), " ")).otherwise(text)


def canonical(text: Column) -> Column:
    """Lower-case words of a text, single-spaced, without copyright statements and in one spelling."""
    words = F.regexp_replace(F.lower(without_claims(text)), r"[^\p{L}\p{N}]+", " ")
    words = F.trim(F.regexp_replace(words, r"\ball rights reserved\b ?", ""))
    for variant, kept in EQUIVALENT.items():
        words = F.replace(words, F.lit(variant), F.lit(kept))
    return words


def known_digests(spark: SparkSession, licenses: list[tuple[str, str]]) -> DataFrame:
    """``license_id`` and ``digest`` of each known text; texts that normalise to nothing are left out."""
    known = spark.createDataFrame(licenses, "license_id string, text string")
    known = known.select("license_id", canonical(F.col("text")).alias("words")).where("words <> ''")
    return known.select("license_id", F.sha2("words", 256).alias("digest")).distinct()


def find_licenses(docs: DataFrame, licenses: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """Licences that a document is, or holds as a line of its own.

    One row per ``doc_id``: ``license_ids`` (sorted, empty if none) and
    ``whole_text`` (true if the entire document is a known licence). The whole
    document and each of its lines are looked up entire. Null and empty texts
    match nothing; rows that share an id, or have none, are reported together.
    Other columns are not read. The list of known licences is small and
    given by the caller, so it is broadcast.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    units = docs.select("doc_id", F.posexplode(F.concat(F.array(text), F.split(text, "\n"))).alias("line", "unit"))
    marked = units.select("doc_id", "line", F.sha2(canonical(F.col("unit")), 256).alias("digest"))
    found = marked.join(F.broadcast(known_digests(docs.sparkSession, licenses)), "digest", "left")
    whole = F.max((F.col("line") == 0) & F.col("license_id").isNotNull())
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license_id")).alias("license_ids"), whole.alias("whole_text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences in every document."""
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents")))
