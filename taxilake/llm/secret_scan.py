"""Secrets in texts: known forms, and strings that look random.

Known forms are found by pattern. Other keys are found by what they are: text
drawn at random from an encoding's alphabet. Every long unbroken string gets
its encoding (hex, base32 or base64) and three tests against true randomness:
chi-squared uniformity of its symbols, the number of runs of capitals, small
letters, digits and signs, and the correlation of neighbouring symbols. A
string counts as ordinary when randomness is rejected. The level for this is
set among all strings of like length with the Benjamini-Hochberg step-up rule,
so that short strings, which prove little, don't hide behind long ones, and
at most the share ``lost`` of those set aside is expected to be random.

The level needs the test results of the whole table. They are counted on a
fixed grid, a few thousand numbers at any input size, so the scan runs twice
over the table and nothing is shuffled but these counts. Everything is made of
Spark's own functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.columns import let, running

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
UNBROKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")
RANKS = {kind: rank for rank, kind in enumerate(KINDS)}

#: Steps of the grid for a factor of ten in a test's result, and its last step.
STEPS, LAST_STEP = 20, 400
#: Code points in a block of text when spans are cut out.
BLOCK = 1024


@dataclass(frozen=True)
class Encoding:
    """An alphabet in the order of its values, the strings that use it, and the sizes of its classes of signs."""

    alphabet: str
    form: str
    classes: tuple[int, ...]


_CAPITALS, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = (
    Encoding(_DIGITS + "abcdef", "^([0-9a-f]+|[0-9A-F]+)$", (10, 6)),
    Encoding(_CAPITALS + "234567", "^[A-Z2-7]+$", (26, 6)),
    Encoding(_CAPITALS + _CAPITALS.lower() + _DIGITS + "+/", "", (26, 26, 10, 2)),
)


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, match) for the leftmost matches of ``pattern`` that don't overlap, in code points."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.filter(F.arrays_zip(found.alias("match"), gaps.alias("gap")), lambda pair: pair["match"].isNotNull())

    def placed(pairs: Column) -> Column:
        ends = running(F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["match"])), lambda a, b: a + b)
        return F.zip_with(pairs, ends, lambda pair, end: F.struct((end - F.length(pair["match"])).alias("start"), end.alias("end"), pair["match"].alias("match")))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return F.when(text.rlike(pattern), let(pairs, placed)).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, by a closed approximation good to about one percent."""
    size = F.greatest(F.abs(z), F.lit(1e-9))
    tail = (1 - F.exp(-1.4 * size)) * F.exp(-size * size / 2) / (1.135 * math.sqrt(2 * math.pi) * size)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _randomness(symbols: Column, encoding: Encoding) -> Column:
    """Chance that a random string over the encoding's alphabet fails one of the three tests as clearly."""
    k, n = len(encoding.alphabet), F.length(symbols)
    squares = F.aggregate(
        F.split(F.lit(encoding.alphabet), ""),
        F.lit(0.0),
        lambda total, sign: total + F.pow(n - F.length(F.replace(symbols, sign, F.lit(""))), 2.0),
    )
    spread = 2 / (9 * (k - 1))
    uniform = (F.cbrt((squares * k / n - n) / (k - 1)) - (1 - spread)) / math.sqrt(spread)

    same, thrice = (sum((c / k) ** power for c in encoding.classes) for power in (2, 3))
    changes = F.length(F.regexp_replace(symbols, "[A-Z]+|[a-z]+|[0-9]+|[+/]+", "x")) - 1
    variance = (n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same * same)
    runs = (changes - (n - 1) * (1 - same)) / F.sqrt(variance)

    def neighbours(values: Column) -> Column:
        pairs = F.zip_with(values, F.slice(values, F.lit(2), F.size(values)), lambda x, y: F.coalesce(x * y, F.lit(0.0)))
        return F.aggregate(pairs, F.lit(0.0), lambda total, product: total + product)

    values = F.transform(F.split(symbols, ""), lambda sign: F.instr(F.lit(encoding.alphabet), sign) - (k + 1) / 2)
    products = let(values, neighbours)
    serial = products / ((k * k - 1) / 12 * F.sqrt(n - 1.0))
    return F.least(F.lit(1.0), 3 * F.least(_upper_tail(uniform), 2 * _upper_tail(F.abs(runs)), 2 * _upper_tail(F.abs(serial))))


def _tested(match: Column) -> Column:
    """Test result of an unbroken string as a step of the grid: 0 for random, more for ordinary."""
    return let(F.translate(match, "-_=", "+/"), _step)


def _step(symbols: Column) -> Column:
    chance = _randomness(symbols, ENCODINGS[-1])
    for encoding in reversed(ENCODINGS[:-1]):
        same_case = F.when(F.lit("a" in encoding.alphabet), F.lower(symbols)).otherwise(symbols)
        chance = F.when(symbols.rlike(encoding.form), _randomness(same_case, encoding)).otherwise(chance)
    return F.least(F.lit(LAST_STEP), F.floor(-STEPS * F.log10(F.greatest(chance, F.lit(1e-300))))).cast("int")


def _band(length: Column) -> Column:
    """Strings of like length: doubling from band to band."""
    return F.floor(F.log2(length)).cast("int")


def unbroken_strings(text: Column) -> Column:
    """Array of (start, end, band, step) for the long unbroken strings of a text."""
    return F.transform(
        matches(text, UNBROKEN),
        lambda m: F.struct(
            m["start"], m["end"], _band(F.length(m["match"])).alias("band"), _tested(m["match"]).alias("step")
        ),
    )


def ordinary_levels(documents: DataFrame, text_column: str = "text", lost: float = 0.05) -> dict[int, int]:
    """For each band of lengths the first step at which a string counts as ordinary; none if nothing can be told.

    A step's chance is rounded up, so rounding sets no random string aside.
    """
    tested = documents.select(F.explode(unbroken_strings(F.col(text_column))).alias("s")).select("s.band", "s.step")
    counts: dict[int, dict[int, int]] = {}
    for band, step, number in tested.groupBy("band", "step").count().collect():  # at most LAST_STEP rows a band
        counts.setdefault(band, {})[step] = number
    levels = {}
    for band, steps in counts.items():
        total, passed = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            passed += steps[step]
            if 10 ** (-step / STEPS) <= lost * passed / total:
                levels[band] = step
    return levels


def _known(text: Column) -> Column:
    """Array of (start, rank, end) for the known forms, in order."""
    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["match"], ASSIGN, 2)) >= 6)
    forms = [assigned, F.when(text.contains("AKIA"), matches(text, ACCESS)), matches(text, HEX)]
    spans = [
        F.transform(
            F.coalesce(found, F.array().cast("array<struct<start:int,end:int,match:string>>")),
            lambda m: F.struct(m["start"].alias("start"), F.lit(RANKS[kind]).alias("rank"), m["end"].alias("end")),
        )
        for kind, found in zip(KINDS, forms)
    ]
    return F.array_sort(F.concat(*spans))


def find_secrets(documents: DataFrame, text_column: str = "text", lost: float = 0.05) -> DataFrame:
    """``documents`` with ``known_secrets`` and ``secrets``, arrays of (start, rank, end) in that order.

    Positions count code points, the end excluded; ``rank`` is the place of
    the kind in KINDS. ``secrets`` adds to the known forms every unbroken string
    that passes for random and overlaps none of them. A null or empty text
    has none. Columns of these names are replaced.
    """
    levels = ordinary_levels(documents, text_column, lost)
    limits = F.array(*[F.lit(levels.get(band, LAST_STEP + 1)) for band in range(64)])
    text = F.coalesce(F.col(text_column), F.lit(""))
    random = F.filter(unbroken_strings(text), lambda s: s["step"] < F.element_at(limits, s["band"] + 1))
    added = F.transform(random, lambda s: F.struct(s["start"], F.lit(RANKS["random"]).alias("rank"), s["end"]))
    both = let(added, lambda added: F.when(F.size(added) > 0, _with_apart(F.col("known_secrets"), added)).otherwise(F.col("known_secrets")))
    return documents.withColumn("known_secrets", _known(text)).withColumn("secrets", both)


def _with_apart(known: Column, added: Column) -> Column:
    """The spans ``known`` and those of ``added`` that overlap none of them, in order."""

    def marked(spans: Column) -> Column:
        is_known = lambda s: s["rank"] != RANKS["random"]
        reached = running(F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), F.greatest)
        later = F.transform(F.reverse(spans), lambda s: F.when(is_known(s), s["start"]).otherwise(2**31 - 1))
        following = F.reverse(running(later, F.least))
        placed = F.arrays_zip(spans.alias("span"), reached.alias("reached"), following.alias("following"))
        apart = lambda p: (p["reached"] <= p["span"]["start"]) & (p["span"]["end"] <= p["following"])
        return F.filter(placed, lambda p: is_known(p["span"]) | apart(p))["span"]

    return let(F.array_sort(F.concat(known, added)), marked)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each stretch covered by ``spans`` (in order of their start) replaced by ``mark``."""

    def between(blocks: Column, start: Column, end: Column) -> Column:
        # Finding a place in a long text means reading up to it, so only the blocks concerned are read.
        first = F.floor(start / BLOCK).cast("int")
        held = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
        return F.substring(held, start - first * BLOCK + 1, end - start)

    def cut(blocks: Column) -> Column:
        def joined(reached: Column) -> Column:
            def piece(span: Column, at: Column) -> Column:
                before = F.when(at > 0, F.get(reached, at - 1)).otherwise(0)
                return F.when(span["start"] >= before, F.concat(between(blocks, before, span["start"]), F.lit(mark))).otherwise("")

            rest = between(blocks, F.element_at(reached, -1), F.length(text))
            return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

        return let(running(spans["end"], F.greatest), joined)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, let(blocks, cut)).otherwise(text)
