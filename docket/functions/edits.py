"""Edit profiles and the Poisson noise likelihood, as Column expressions.

An edit profile splits the edit distance between an observed label and a
target name into insertions, deletions and replacements. Cell (i, j) of the
table covers the first i observed and the first j target characters:

* cell (0, j) is j insertions, cell (i, 0) is i deletions;
* equal characters copy cell (i-1, j-1);
* otherwise the cheapest neighbour is extended by one edit: an insertion from
  (i-1, j), a deletion from (i, j-1), a replacement from (i-1, j-1), ties
  preferring that order.

The total always equals the Levenshtein distance; the split depends on the
tie order. Labels are short, so the tables of many pairs are filled together,
one diagonal at a time, with NumPy. Strings of more than ``SHORT`` characters are
compared one pair at a time, row by row, with nested ``aggregate`` calls over
code-point arrays. There, one cell is one bigint holding the three counts in
lanes, which keeps the rows primitive arrays. There are two ways to part the bits: for strings of up to 2,097,151
characters each, and for a longer one against one of up to 2,047, as there are
never more replacements than the shorter string has characters. Other pairs
have tables of over four billion cells and raise an error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from docket.session import ship_package

#: Characters of the longest strings whose tables are filled together.
SHORT = 255
#: Cells of a diagonal that are filled at once.
BLOCK = 1 << 15
# A cell holds its distance, the last edit's place in the tie order, insertions and deletions.
_DISTANCE, _ORDER, _INSERTION = 1 << 18, 1 << 16, 1 << 8


class Lanes(NamedTuple):
    """Bits of a cell that hold its deletions and its replacements. The rest
    holds its insertions, as many as deletions."""

    deletions: int
    replacements: int

    @property
    def one_insertion(self) -> int:
        return 1 << (self.deletions + self.replacements)

    @property
    def one_deletion(self) -> int:
        return 1 << self.replacements

    def counts(self, cell: Column) -> tuple[Column, Column, Column]:
        """Insertions, deletions and replacements of a cell."""
        return (F.shiftright(cell, self.deletions + self.replacements),
                F.shiftright(cell, self.replacements).bitwiseAND(F.lit((1 << self.deletions) - 1)),
                cell.bitwiseAND(F.lit((1 << self.replacements) - 1)))

    def fit(self, n: Column, m: Column) -> Column:
        """Whether strings of these lengths have counts that fit."""
        return (F.greatest(n, m) < 1 << self.deletions) & (F.least(n, m) < 1 << self.replacements)


EVEN, LONG = Lanes(21, 21), Lanes(26, 11)


def _cheapest(ins_cell: Column, del_cell: Column, rep_cell: Column, lanes: Lanes) -> Column:
    ci, cd, cr = (i + d + r for i, d, r in map(lanes.counts, (ins_cell, del_cell, rep_cell)))
    return (F.when((ci <= cd) & (ci <= cr), ins_cell + F.lit(lanes.one_insertion))
            .when(cd <= cr, del_cell + F.lit(lanes.one_deletion))
            .otherwise(rep_cell + F.lit(1)))


def _by_rows(observed_chars: Column, target_chars: Column, n: Column, m: Column, lanes: Lanes) -> Column:
    """Fill the table row by row (inner loop over the target)."""
    first_row = F.transform(F.sequence(F.lit(0), m), lambda j: j.cast("bigint") * F.lit(lanes.one_insertion))

    def next_row(prev: Column, i: Column) -> Column:
        ch = F.element_at(observed_chars, i)

        def next_cell(cur: Column, j: Column) -> Column:
            diag = F.element_at(prev, j)              # cell (i-1, j-1)
            up = F.element_at(prev, j + 1)            # cell (i-1, j)
            left = F.element_at(cur, -1)              # cell (i, j-1)
            cell = F.when(ch == F.element_at(target_chars, j), diag).otherwise(
                _cheapest(up, left, diag, lanes))
            return F.concat(cur, F.array(cell))

        return F.aggregate(F.sequence(F.lit(1), m), F.array(i.cast("bigint") * F.lit(lanes.one_deletion)),
                           next_cell)

    return F.element_at(F.aggregate(F.sequence(F.lit(1), n), first_row, next_row), -1)


def _by_columns(observed_chars: Column, target_chars: Column, n: Column, m: Column, lanes: Lanes) -> Column:
    """Fill the same table column by column (inner loop over the observed text)."""
    first_col = F.transform(F.sequence(F.lit(0), n), lambda i: i.cast("bigint") * F.lit(lanes.one_deletion))

    def next_col(prev: Column, j: Column) -> Column:
        ch = F.element_at(target_chars, j)

        def next_cell(cur: Column, i: Column) -> Column:
            diag = F.element_at(prev, i)              # cell (i-1, j-1)
            left = F.element_at(prev, i + 1)          # cell (i, j-1)
            up = F.element_at(cur, -1)                # cell (i-1, j)
            cell = F.when(F.element_at(observed_chars, i) == ch, diag).otherwise(
                _cheapest(up, left, diag, lanes))
            return F.concat(cur, F.array(cell))

        return F.aggregate(F.sequence(F.lit(1), n), F.array(j.cast("bigint") * F.lit(lanes.one_insertion)),
                           next_cell)

    return F.element_at(F.aggregate(F.sequence(F.lit(1), m), first_col, next_col), -1)


def _profile(observed_chars: Column, target_chars: Column, lanes: Lanes) -> Column:
    """The final cell's counts for two arrays of characters.

    Each new row (or column) is built by appending to an array, so the inner
    loop runs over the shorter string: the cost is
    O(longer x shorter^2) per pair.
    """
    n, m = F.size(observed_chars), F.size(target_chars)
    cell = (F.when(n >= m, _by_rows(observed_chars, target_chars, n, m, lanes))
            .otherwise(_by_columns(observed_chars, target_chars, n, m, lanes)))
    return F.transform(F.array(cell), lambda x: _counts(*lanes.counts(x)))[0]


def _counts(n_ins: Column, n_del: Column, n_rep: Column) -> Column:
    return F.struct(n_ins.cast("int").alias("ins"), n_del.cast("int").alias("del"), n_rep.cast("int").alias("rep"))


def edit_counts(observed_chars: Column, target_chars: Column) -> Column:
    """``ins``, ``del`` and ``rep`` for two arrays of characters."""
    n, m = F.size(observed_chars), F.size(target_chars)
    none = F.lit(0)
    return (F.when(observed_chars.isNull() | target_chars.isNull(), F.lit(None))
            .when(n == 0, _counts(m, none, none)).when(m == 0, _counts(none, n, none))
            .when(EVEN.fit(n, m), _profile(observed_chars, target_chars, EVEN))
            .when(LONG.fit(n, m), _profile(observed_chars, target_chars, LONG))
            .otherwise(F.raise_error(F.lit("two strings have too many characters to compare"))))


def chars(text: Column) -> Column:
    """A string as an array of its code points ('' splits to [''], so it is
    special-cased to the empty array)."""
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(text, ""))


def _code_points(texts: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """One column of code points for each text, filled up with zeros."""
    table = np.zeros((len(texts), int(lengths.max())), np.uint32)
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    return np.ascontiguousarray(table.T)


def _fill_together(observed: pa.Array, target: pa.Array, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The final cells of the tables of many pairs with ``n`` and ``m`` characters."""
    a, b = _code_points(observed, n)[::-1], _code_points(target, m)
    rows, columns = len(a), len(b)
    # Cell (i, j) is entry j of diagonal i + j; ``last`` and ``before`` are the two diagonals before it.
    before, last, cells = (np.zeros((columns + 1, len(n)), np.int32) for _ in range(3))
    final = np.zeros(len(n), np.int32)
    for k in range(1, rows + columns + 1):
        low, high = max(1, k - rows), min(k - 1, columns)
        if low <= high:
            diagonal = before[low - 1 : high]
            edited = np.minimum(last[low : high + 1] + (_DISTANCE + _INSERTION), last[low - 1 : high] + (_DISTANCE + _ORDER + 1))
            np.minimum(edited, diagonal + (_DISTANCE + 2 * _ORDER), out=edited)
            edited &= ~(3 * _ORDER)
            equal = a[rows - k + low : rows - k + high + 1] == b[low - 1 : high]
            cells[low : high + 1] = np.where(equal, diagonal, edited)
        cells[0] = k * (_DISTANCE + 1)
        if k <= columns:
            cells[k] = k * (_DISTANCE + _INSERTION)
        done = np.flatnonzero(n + m == k)
        final[done] = cells[m[done], done]
        before, last, cells = last, cells, before
    return final


def _short_counts(observed: pa.Array, target: pa.Array) -> pa.Array:
    """``ins``, ``del`` and ``rep`` of pairs of short strings, null for others."""
    known = pc.and_(pc.is_valid(observed), pc.is_valid(target))
    places = np.flatnonzero(known.to_numpy(zero_copy_only=False))
    observed, target = observed.take(pa.array(places)), target.take(pa.array(places))
    n, m = (pc.utf8_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (observed, target))
    # Pairs of like lengths are filled together.
    order = np.lexsort((n, m))
    final = np.zeros(len(known), np.int32)
    step = BLOCK // (SHORT + 1)
    begin = 0
    while begin < len(order):
        end = min(len(order), begin + max(step, BLOCK // (int(m[order[begin]]) + 1)))
        some = order[begin:end]
        final[places[some]] = _fill_together(observed.take(pa.array(some)), target.take(pa.array(some)), n[some], m[some])
        begin = end
    n_ins, n_del = final // _INSERTION % 256, final % 256
    counts = [pa.array(x, pa.int32()) for x in (n_ins, n_del, final // _DISTANCE - n_ins - n_del)]
    return pa.StructArray.from_arrays(counts, ["ins", "del", "rep"], mask=pc.invert(known))


def with_edit_profile(df, observed: str, target: str, prefix: str = "n_"):
    """Add ``n_ins``, ``n_del``, ``n_rep`` (int) for two string columns.

    The character arrays of long strings are computed once per row in a
    projection below the table fill. Null inputs give null counts.
    """
    ship_package(df.sparkSession)
    tmp_o, tmp_t, tmp_p = "__edit_o", "__edit_t", "__edit_p"
    short = F.greatest(F.length(observed), F.length(target)) <= SHORT
    counts = F.arrow_udf(_short_counts, "ins int, del int, rep int")
    staged = df.withColumn(tmp_p, counts(F.when(short, F.col(observed)), F.when(short, F.col(target))))
    staged = staged.withColumn(tmp_o, F.when(~short, chars(F.col(observed)))).withColumn(tmp_t, F.when(~short, chars(F.col(target))))
    staged = staged.withColumn(tmp_p, F.coalesce(tmp_p, edit_counts(F.col(tmp_o), F.col(tmp_t))))
    return (staged.withColumn(f"{prefix}ins", F.col(tmp_p)["ins"])
            .withColumn(f"{prefix}del", F.col(tmp_p)["del"])
            .withColumn(f"{prefix}rep", F.col(tmp_p)["rep"])
            .drop(tmp_o, tmp_t, tmp_p))


def log_factorial(k: Column) -> Column:
    """ln(k!) as a sum of logs, exact for any count (k! overflows past 20)."""
    return F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0),
                       lambda acc, x: acc + F.ln(x.cast("double")))


def poisson_log_pmf(k: Column, mean) -> Column:
    """log P(k; mean) = k ln(mean) - mean - ln k!. A mean of 0 gives 0 for k = 0
    and minus infinity otherwise."""
    mean = mean if isinstance(mean, Column) else F.lit(float(mean))
    return (F.when(mean == 0, F.when(k == 0, F.lit(0.0)).otherwise(F.lit(float("-inf"))))
            .otherwise(k.cast("double") * F.ln(mean) - mean - log_factorial(k)))


def noise_log_likelihood(n_ins: Column, n_del: Column, n_rep: Column,
                         ins_rate, del_rate, rep_rate) -> Column:
    return (poisson_log_pmf(n_ins, ins_rate) + poisson_log_pmf(n_del, del_rate)
            + poisson_log_pmf(n_rep, rep_rate))


def noise_likelihood(n_ins: Column, n_del: Column, n_rep: Column,
                     ins_rate, del_rate, rep_rate) -> Column:
    """Product of the three Poisson probabilities of a profile."""
    return F.exp(noise_log_likelihood(n_ins, n_del, n_rep, ins_rate, del_rate, rep_rate))
