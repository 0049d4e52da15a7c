"""Find credentials in texts by form and by randomness.

Three forms are certain: values assigned to names such as ``password``, access key ids, and
long hexadecimal strings.  Beyond these, long strings of letters and digits are tested for
randomness in the encoding that they appear to have:

* chi-squared: are the alphabet's characters equally frequent, or as frequent as in language?
* serial correlation: does a character foretell the next, as vowels and consonants do?
* runs: do letters, capitals and digits alternate more often than in names people make up?

The first two must not speak against chance.  All three give evidence for it: how many times
likelier the string is by chance in its encoding than as a made-up name, by the frequencies of
its letters, their succession and its runs.  A made-up name seems x times likelier by chance in
at most one of x cases, and the Benjamini-Hochberg rule, applied to strings of similar length
over the whole corpus, sets how large x must be so that few of the finds are false.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Form, pattern, group to measure and its least length, in the order in which spans are listed.
FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: A string that may be random: long, of letters and digits, with both.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
_SMALL, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
_CAPITALS = _SMALL.upper()
#: Alphabets of encodings; a string has the first that holds all its characters.
ENCODINGS = (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _CAPITALS + "234567", _SMALL + _DIGITS, _CAPITALS + _DIGITS, _CAPITALS + _SMALL + _DIGITS,
             _CAPITALS + _SMALL + _DIGITS + "+/", _CAPITALS + _SMALL + _DIGITS + "-_", _CAPITALS + _SMALL + _DIGITS + "+/-_")
#: Share of finds by randomness that may be false.
FALSE_SHARE = 0.01
#: Chance of a change between letters, capitals and digits at each character of a made-up name.
NAME_CHANGES = 0.2
#: How often made-up names have each letter from a to z, about, in thousandths.
NAME_LETTERS = (82, 15, 33, 42, 140, 14, 17, 32, 73, 4, 10, 45, 26, 76, 65, 24, 3, 67, 69, 69, 35, 11, 11, 3, 11, 7)
#: Chance that a letter of a made-up name is a vowel: after a vowel, a consonant, or neither.
NAME_VOWELS = {"v": 0.2, "c": 0.55, "": 0.4}
#: A test speaks against chance beyond so many standard deviations.
UNLIKELY = 3.3
_FINEST = 400  # steps of a tenth of a power of ten in which chances are counted


def matches(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Places of a pattern in a text: an array of (start, end, value), in code points.

    Matches do not overlap; those whose ``group`` is shorter than ``least`` are left out.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,value:string,size:int>>")

    def step(so_far: Column, item: Column) -> Column:
        start = so_far["at"] + F.length(item["gap"])
        end = start + F.length(item["found"])
        span = F.struct(start.alias("start"), end.alias("end"), item["found"].alias("value"), F.length(item["measured"]).alias("size"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    items = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("found"), measured.alias("measured"))
    walked = F.aggregate(items, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), F.filter(walked, lambda s: s["size"] >= least)).otherwise(empty)


def _shape(letter: str) -> str:
    """Vowel, consonant, digit or sign; capitals for capitals."""
    if letter.isdigit() or not letter.isalpha():
        return "1" if letter.isdigit() else "-"
    shape = "v" if letter.lower() in "aeiouy" else "c"
    return shape.upper() if letter.isupper() else shape


def _character_chances() -> list[float]:
    """Powers of ten of each character of the last encoding, among those of its shape in names."""
    share = dict(zip(_SMALL, NAME_LETTERS)) | dict(zip(_CAPITALS, NAME_LETTERS))
    return [math.log10(share.get(c, 1) / sum(share.get(d, 1) for d in ENCODINGS[-1] if _shape(d) == _shape(c))) for c in ENCODINGS[-1]]


def _step_chances() -> dict[str, float]:
    """Powers of ten of each shape after another in names; ``^`` stands before the first."""
    kind = {"v": "a", "c": "a", "V": "A", "C": "A", "1": "1", "-": "-", "^": "^"}
    chances = {}
    for before in kind:
        for after in "vcVC1-":
            chance = 1 / 4 if before == "^" else 1 - NAME_CHANGES if kind[before] == kind[after] else NAME_CHANGES / 3
            if after.isalpha():
                vowel = NAME_VOWELS[before.lower() if before.isalpha() else ""]
                chance *= vowel if after in "vV" else 1 - vowel
            chances[before + after] = math.log10(chance)
    return chances


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)


def _name_chance(value: Column) -> Column:
    """Powers of ten of the chance that a made-up name of this length is ``value``."""
    known = ENCODINGS[-1]
    frequencies = F.array(*map(F.lit, _character_chances()))
    steps = F.create_map(*(F.lit(x) for pair in _step_chances().items() for x in pair))
    shapes = F.split(F.translate(value, known, "".join(map(_shape, known))), "")
    before = F.concat(F.array(F.lit("^")), F.slice(shapes, 1, F.length(value) - 1))
    letters = F.transform(F.split(value, ""), lambda c: F.element_at(frequencies, F.instr(F.lit(known), c)))
    return _sum(letters) + _sum(F.zip_with(before, shapes, lambda a, b: steps[F.concat(a, b)]))


def randomness(value: Column) -> Column:
    """Test results of one string: evidence (powers of ten, 0 if a test speaks against chance)."""
    alphabet = F.lit(ENCODINGS[-1])
    for letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.translate(value, letters, "") == "", F.lit(letters)).otherwise(alphabet)
    return F.transform(F.array(alphabet), lambda a: _evidence(value, a))[0]


def _evidence(value: Column, alphabet: Column) -> Column:
    n = F.length(value)
    letters = F.split(alphabet, "")
    width = F.length(alphabet)
    expected = n / width
    counts = F.transform(letters, lambda c: n - F.length(F.replace(value, c, F.lit(""))))
    chi = F.aggregate(counts, F.lit(0.0), lambda s, c: s + (c - expected) * (c - expected) / expected)
    uneven = (chi - (width - 1)) / F.sqrt(2.0 * (width - 1))
    middle = (width - 1) / 2
    codes = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c) - 1 - middle)
    pairs = F.zip_with(F.slice(codes, 1, n - 1), F.slice(codes, 2, n - 1), lambda a, b: a * b)
    spread = (width * width - 1) / 12
    serial = _sum(pairs) / (spread * F.sqrt(n - 1))
    # any of the encodings may have been the one, which makes a high result so much likelier
    likelier = -n * F.log10(width.cast("double")) - math.log10(len(ENCODINGS)) - _name_chance(value)
    return F.when((uneven < UNLIKELY) & (F.abs(serial) < UNLIKELY), F.greatest(likelier, F.lit(0.0))).otherwise(0.0)


def _length_class(value: Column) -> Column:
    return F.floor(F.log2(F.length(value).cast("double")) * 2).cast("int")


def random_strings(text: Column) -> Column:
    """Candidates of a text: (start, end, length_class, evidence)."""
    return F.transform(matches(text, CANDIDATE, least=20), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), _length_class(s["value"]).alias("length_class"), randomness(s["value"]).alias("evidence")))


def evidence_needed(docs: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """Least evidence of a find for each class of length, from all candidates in ``text``.

    Chances are counted in steps, so the result has a bounded size whatever the corpus.
    """
    step = F.least(F.floor(F.col("s.evidence") * 10), F.lit(_FINEST)).cast("int")
    counted = docs.select(F.explode(random_strings(F.col("text"))).alias("s")).groupBy(F.col("s.length_class").alias("kind"), step.alias("step")).count()
    needed: dict[int, float] = {}
    by_kind: dict[int, dict[int, int]] = {}
    for kind, at, n in counted.collect():
        by_kind.setdefault(kind, {})[at] = n
    for kind, counts in by_kind.items():
        total, above = sum(counts.values()), 0
        for at in sorted(counts, reverse=True):
            above += counts[at]
            if 10 ** (-at / 10) <= false_share * above / total:
                needed[kind] = at / 10
    return needed


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Add ``secrets`` to documents with a ``text``: an array of (start, form, kind, end).

    Sorted by start, then form; ends are exclusive, in code points.  Kinds are those of
    ``FORMS``, then ``random``.  A null text has none.  The column replaces one of its name.
    """
    text = F.coalesce("text", F.lit(""))
    needed = evidence_needed(docs.select(text.alias("text")), false_share)
    spans = [_named(matches(text, pattern, group, least), form, kind) for form, (kind, pattern, group, least) in enumerate(FORMS)]
    if needed:
        limits = F.create_map(*(F.lit(x) for pair in needed.items() for x in pair))
        sure = F.filter(random_strings(text), lambda s: s["evidence"] >= F.coalesce(limits[s["length_class"]], F.lit(math.inf)))
        spans.append(_named(sure, len(FORMS), "random"))
    return docs.withColumn("secrets", F.array_sort(F.concat(*spans)))


def _named(spans: Column, form: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(form).alias("form"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _of_form(spans: Column | str, form: int) -> Column:
    return F.filter(spans, lambda s: s["form"] == form)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts by form, a digest of the certain spans and all spans, for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "secrets")
    certain = F.filter("secrets", lambda s: s["form"] < len(FORMS))
    counts = [F.size(_of_form("secrets", k)).cast("long").alias(f"n_{kind}") for k, (kind, *_) in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
