"""Column expressions over whole texts, shared by the SQL-only operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

BLANKS = r"\x20\x09-\x0D"
SHINGLE_WORDS = 5


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often
    ``use`` mentions it, also inside functions of array elements."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def words(text: Column) -> Column:
    """The runs of characters that are not ASCII white space."""
    return F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(text, upper, upper.lower())


def shingle_hashes(found: Column, size: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash of each run of ``size`` words; none for fewer words."""
    return F.when(F.size(found) < size, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(found) - size), lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(size))))
    )


RUN, TEXT_BLOCK = 256, 1024


def running(numbers: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each element, all elements up to it joined, such as running sums.

    Arrays grow by copying, so each run of ``RUN`` elements gets its own, and the
    time stays in proportion to the length."""

    def along(values: Column) -> Column:
        def step(found: Column, x: Column) -> Column:
            return F.concat(found, F.array(F.when(F.size(found) == 0, x).otherwise(join(F.try_element_at(found, F.lit(-1)), x))))

        return F.aggregate(values, F.array().cast("array<int>"), step)

    def joined(inner: Column) -> Column:
        ends = along(F.transform(inner, lambda run: F.element_at(run, -1)))
        return bind(ends, lambda before: F.flatten(F.transform(inner, lambda run, k: F.when(k == 0, run).otherwise(F.transform(run, lambda x: join(F.get(before, k - 1), x))))))

    def by_runs(values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN).cast("int")), lambda k: along(F.slice(values, k * RUN + 1, RUN)))

    return bind(numbers, lambda values: F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(bind(by_runs(values), joined)))


def text_blocks(text: Column) -> Column:
    """The text in blocks of ``TEXT_BLOCK`` characters, for ``stretch``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))


def stretch(blocks: Column, start: Column, stop: Column) -> Column:
    """Characters from ``start`` to ``stop`` of a text given as ``text_blocks``; unlike
    ``substring`` it doesn't walk through the text from its beginning."""
    first, last = F.floor(start / TEXT_BLOCK).cast("int"), F.floor(stop / TEXT_BLOCK).cast("int")
    head = F.coalesce(F.get(blocks, first), F.lit(""))
    across = F.concat(
        F.substring(head, start % TEXT_BLOCK + 1, F.lit(TEXT_BLOCK)),
        F.array_join(F.slice(blocks, first + 2, F.greatest(last - first - 1, F.lit(0))), ""),
        F.substring(F.coalesce(F.get(blocks, last), F.lit("")), F.lit(1), stop % TEXT_BLOCK),
    )
    return F.when(first == last, F.substring(head, start % TEXT_BLOCK + 1, stop - start)).otherwise(across)
