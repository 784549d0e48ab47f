"""Find credentials in text: known forms by pattern, others because they look random.

Everything runs as DataFrame functions.  Two Markov models of neighbouring
characters, one of secrets and one of ordinary identifiers, are learned from the
corpus itself: the known forms are the samples of secrets, and long words that
no pattern takes are those of identifiers.
"""

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.session import stored

#: Kinds of secrets with a known form: pattern, the group that holds the secret, and its least length.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
WORD = r"[A-Za-z0-9+/_=-]{20,}"
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-."
SIZE = len(SYMBOLS) + 1
#: Matches that are placed together.
BLOCK = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _spans(text: str, pattern: str, kind: str, order: int, group: int, least: int) -> Column:
    """Matches as structs ``start, order, end, kind, value``; places count code points.

    Adding to a list copies it.  So matches are placed in blocks, and then blocks in the
    text, or the time would grow as the square of the matches.
    """
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
                         F.regexp_extract(pair["match"], pattern, group).alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    def shift(state: Column, block: Column) -> Column:
        moved = F.transform(block["found"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["order"], (s["end"] + state["at"]).alias("end"), s["kind"], s["value"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def place(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), (F.size(pairs) / BLOCK).cast("int")), lambda b: F.aggregate(
            F.slice(pairs, b * BLOCK + 1, BLOCK), F.struct(F.lit(0).alias("at"), F.expr(none).alias("found")), add))
        lists = F.expr(f"slice(array({none}), 1, 0)")
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), lists.alias("found")), shift, lambda s: F.flatten(s["found"]))

    none = "cast(array() as array<struct<start:int, order:int, end:int, kind:string, value:string>>)"
    pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    found = F.filter(_bound(pairs, place), lambda s: F.length(s["value"]) >= least)
    return F.when(F.col(text).rlike(pattern), found).otherwise(F.expr(none))


def _touches(known: str) -> str:
    """Whether the span ``w`` overlaps one in ``known``, a list in order without overlaps: a binary search."""
    powers = ", ".join(str(1 << i) for i in range(30, -1, -1))
    passed = f"aggregate(array({powers}), 0, (n, more) -> if(get({known}, n + more - 1).`end` <= w.start, n + more, n))"
    return f"(size({known}) > 0 and coalesce(get({known}, {passed}).start < w.`end`, false))"


def _codes(value: str) -> str:
    """The place of each character in SYMBOLS, from 1; 0 stands for other characters."""
    return f"transform(split({value}, ''), c -> locate(c, '{SYMBOLS}'))"


def _steps(value: str) -> Column:
    """A number below SIZE squared for each pair of neighbouring characters."""
    return _bound(F.expr(_codes(value)), lambda codes: F.zip_with(
        F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * SIZE + b))


def _evidence(samples: DataFrame) -> list[float] | None:
    """For each pair of characters, how much it speaks for a secret, in nats; from rows of ``secret, value``."""
    counted = samples.filter("length(value) > 1").select("secret", F.explode(_steps("value")).alias("step"))
    counts = {(r["secret"], r["step"]): r["count"] for r in counted.groupBy("secret", "step").count().collect()}
    if len({kind for kind, _ in counts}) < 2:
        return None
    before, after, kinds = defaultdict(int), defaultdict(int), defaultdict(int)
    for (kind, step), n in counts.items():
        before[kind, step // SIZE] += n
        after[kind, step % SIZE] += n
        kinds[kind, step // SIZE] += 1
    total = {kind: sum(n for (k, _), n in before.items() if k == kind) for kind in (True, False)}

    def chance(kind: bool, step: int) -> float:
        """Of the second character after the first, or how common it is at all where the pair is rare.

        Each pair gives one of its counts away, so a secret among the identifiers doesn't vouch for itself.
        """
        alone = (after[kind, step % SIZE] + 0.5) / (total[kind] + 0.5 * SIZE)
        first = kind, step // SIZE
        return (max(0, counts.get((kind, step), 0) - 1) + (5 + kinds[first]) * alone) / (before[first] + 5)

    return [math.log(chance(True, step) / chance(False, step)) for step in range(SIZE * SIZE)]


def find_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", least_evidence: float = 10.0) -> DataFrame:
    """``doc_id`` with ``known``, spans of a known form, and ``spans``, which adds words that look random.

    Spans are structs ``start, order, end, kind``, sorted; places count code
    points and ends are exclusive.  A word of 20 or more characters that touches
    no known span counts as ``random`` if the ratio of its likelihoods under the
    two models is at least exp(``least_evidence``).  NULL and empty texts have no
    spans, and repeated rows have the same.  A corpus without known secrets or
    without long words adds none.
    """
    whole = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    forms = [_spans("text", pattern, kind, order, group, least)
             for order, (kind, (pattern, group, least)) in enumerate(FORMS.items())]
    found = whole.select("doc_id", *[form.alias(kind) for form, kind in zip(forms, FORMS)],
                         _spans("text", WORD, "random", len(FORMS), 0, 20).alias("words"))
    free = F.expr(f"filter(words, w -> not ({' or '.join(map(_touches, FORMS))}))")
    found = stored(found.select("doc_id", F.concat(*FORMS).alias("known"), free.alias("words")), "spans")

    samples = [found.select(F.lit(kind).alias("secret"), F.explode(spans).alias("span")).select("secret", "span.value")
               for kind, spans in ((True, "known"), (False, "words"))]
    evidence = _evidence(samples[0].unionByName(samples[1]))
    if evidence is None:
        random = F.slice("words", 1, 0)
    else:
        # Constant folding turns this text into one array when the query is planned.
        table = "cast(split('" + ",".join(f"{x:.3f}" for x in evidence) + "', ',') as array<double>)"
        add = (f"named_struct('last', code, 'sum', sums.sum + "
               f"if(sums.last < 0, 0D, {table}[greatest(0, sums.last) * {SIZE} + code]))")
        random = F.expr(f"filter(words, w -> aggregate({_codes('w.value')}, named_struct('last', -1, 'sum', 0D), "
                        f"(sums, code) -> {add}, sums -> sums.sum) >= {least_evidence})")
    bare = lambda spans: F.array_sort(F.transform(spans, lambda s: s.dropFields("value")))
    return found.select("doc_id", bare("known").alias("known"), bare(F.concat("known", random)).alias("spans"))


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
