"""Secrets in texts: known patterns, and strings too random to be words.

Known patterns are found by regular expressions.  Beyond them, long strings of one character
class are scanned with a sliding window whose Shannon entropy is updated from the counts of the
characters that enter and leave; strings with a window above their class's threshold are
secrets unless an allow-list explains them.  Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.quality import let

ASSIGN = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# Runs are greedy, so a minimum length in the pattern equals dropping shorter runs.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
MIN_ASSIGNED = 8
KINDS = ("assign", "access", "hex", "entropy")

# Candidate strings: whole runs of these characters that hold both letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
# Character classes, in the order they are tried, with the entropy in bits a window must reach:
# 99 of 100 random strings of ``WINDOW`` characters of the class do.
CLASSES = ((r"^[0-9A-Fa-f]+$", 2.88), (r"^[0-9A-Z]+$", 3.38), (r"^[0-9a-z]+$", 3.4), (r"", 3.64))
# Strings that look random but are public: UUIDs, dates and ids joined by hyphens, paths of
# words, and placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-([0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}$",
    r"^[0-9]++(?:[_/=-]++[0-9]++)*+$",
    r"^[_/=-]*+[A-Za-z]*+[0-9]{0,4}+(?:[_/=-]++[A-Za-z]*+[0-9]{0,4}+)*+$",
    r"(?i)example|placeholder|changeme",
)


def running_sums(values: Column) -> Column:
    """Sums of the elements before each one, in blocks so that long arrays stay cheap."""
    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0), lambda s, x: s + x)

    def within(v: Column, block: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / block).cast("int")),
                             lambda b: total(F.slice(v, b * block + 1, block)))
        before = let(blocks, lambda s: F.transform(s, lambda x, i: total(F.slice(s, F.lit(1), i))))
        return let(before, lambda s: F.transform(v, lambda x, i: F.get(
            s, F.floor(i / block).cast("int")) + total(F.slice(v, i - i % block + 1, i % block))))

    return let(values, lambda v: let(F.ceil(F.sqrt(F.size(v) + 1)).cast("int"),
                                     lambda block: within(v, block)))


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, found) for a pattern's matches, leftmost first, in code points.

    The pieces between matches give the places: matches and pieces take turns.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(f: Column, g: Column) -> Column:
        steps = F.transform(f, lambda x, i: F.length(F.get(g, i)) + F.length(x))
        return let(running_sums(steps), lambda s: F.transform(f, lambda x, i: let(
            F.get(s, i) + F.length(F.get(g, i)), lambda at: F.struct(
                at.alias("start"), (at + F.length(x)).alias("end"), x.alias("found")))))

    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.when(text.rlike(pattern), let(found, lambda f: let(gaps, lambda g: placed(f, g)))).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` neighbouring ASCII characters.

    The state holds a count for each character and the sum of c * log2(c); every step changes
    only the counts of the character that enters and the one that leaves.
    """
    def weight(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c)).otherwise(0.0)

    def moved(state: Column, code: Column, by: int) -> Column:
        return let(F.get(state["counts"], code), lambda c: F.struct(
            F.transform(state["counts"], lambda x, j: F.when(j == code, x + by).otherwise(x)).alias("counts"),
            (state["total"] + weight(c + by) - weight(c)).alias("total"), state["least"].alias("least")))

    def step(codes: Column):
        def run(state: Column, i: Column) -> Column:
            freed = F.when(i >= window, moved(state, F.get(codes, i - window), -1)).otherwise(state)
            return let(let(freed, lambda s: moved(s, F.get(codes, i), 1)), lambda s: F.struct(
                s["counts"].alias("counts"), s["total"].alias("total"),
                F.when(i >= window - 1, F.least(s["least"], s["total"])).otherwise(s["least"]).alias("least")))
        return run

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float("inf")).alias("least"))
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    return let(codes, lambda a: F.aggregate(
        F.sequence(F.lit(0), F.size(a) - 1), start, step(a),
        lambda s: F.log2(F.lit(float(window))) - s["least"] / window))


def is_random(value: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a candidate string has a window too random for its class, and no allowed form."""
    bar = F.lit(None)
    for pattern, bits in reversed(CLASSES):
        bar = F.when(value.rlike(pattern), F.lit(bits)).otherwise(bar)
    known = F.lit(False)
    for pattern in allowed:
        known = known | value.rlike(pattern)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed & ~known, window_entropy(value) >= bar).otherwise(False)


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Array of (start, kind, end) by start, then kind (an index into ``KINDS``).

    Starts and ends count code points, ends are exclusive.  Random strings inside a span of a
    known pattern are not listed again.  A null text is an empty one and has no spans.
    """
    whole = F.coalesce(text, F.lit(""))

    def spans(found: Column, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))

    assigned = F.filter(matches(whole, ASSIGN), lambda m: F.length(
        F.regexp_extract(m["found"], ASSIGN, 1)) >= MIN_ASSIGNED)
    base = F.concat(spans(assigned, "assign"), spans(matches(whole, ACCESS), "access"),
                    spans(matches(whole, HEX), "hex"))
    odd = F.filter(matches(whole, CANDIDATE), lambda m: is_random(m["found"], allowed))
    return let(base, lambda b: F.sort_array(F.concat(b, F.filter(spans(odd, "entropy"), lambda s: ~F.exists(
        b, lambda x: (x["start"] <= s["start"]) & (x["end"] >= s["end"]))))))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, secrets) for every row of ``docs``, with the spans of ``secret_spans``."""
    return docs.select(F.col(id_col), secret_spans(F.col(text_col)).alias("secrets"))


def mask_secrets(text: Column, mark: str = "[secret]") -> Column:
    """The text with every secret, or run of overlapping ones, replaced by ``mark``.

    Texts without secrets come back as they are, null ones included.
    """
    def masked(spans: Column) -> Column:
        def end_before(i: Column) -> Column:
            return F.coalesce(F.array_max(F.transform(F.slice(spans, F.lit(1), i), lambda s: s["end"])), F.lit(0))

        pieces = F.filter(F.transform(spans, lambda s, i: let(end_before(i), lambda e: F.when(
            (s["start"] >= e) & ((s["start"] > e) | (i == 0)),
            F.substring(text, e + 1, s["start"] - e)))), lambda p: p.isNotNull())
        rest = F.substring(text, end_before(F.size(spans)) + 1, F.length(text))
        return F.concat(F.array_join(F.transform(pieces, lambda p: F.concat(p, F.lit(mark))), ""), rest)

    return let(secret_spans(text), lambda s: F.when(F.size(s) > 0, masked(s)).otherwise(text))
