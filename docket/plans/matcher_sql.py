"""SQL fragments (DuckDB) that state the matcher's answers, used to build
the expected-answer SQL of the matching, calibration and analysis jobs.

``edit_profile(o, a)`` is the edit table written with ``list_reduce``: cell
(0, j) is j insertions, cell (i, 0) is i deletions, equal characters copy the
diagonal, otherwise the cheapest neighbour wins with ties going to insertion
(from the cell above), then deletion (from the left), then replacement.
The result is a list ``[n_ins, n_del, n_rep]``.
"""

from __future__ import annotations

from docket.config import (DEFAULT_DEL_RATE, DEFAULT_INS_RATE, DEFAULT_LIKELIHOOD_THRESHOLD,
                           DEFAULT_POSTERIOR_THRESHOLD, DEFAULT_REP_RATE)


def edit_profile(o: str, a: str) -> str:
    return f"""list_reduce(
    range(1, length({o}) + 1),
    lambda prev, i: list_reduce(
        range(1, length({a}) + 1),
        lambda cur, j: list_append(cur,
            CASE WHEN substr({o}, i::INT, 1) = substr({a}, j::INT, 1) THEN prev[j]
                 WHEN list_sum(prev[j + 1]) <= list_sum(cur[-1]) AND list_sum(prev[j + 1]) <= list_sum(prev[j])
                      THEN [prev[j + 1][1] + 1, prev[j + 1][2], prev[j + 1][3]]
                 WHEN list_sum(cur[-1]) <= list_sum(prev[j]) THEN [cur[-1][1], cur[-1][2] + 1, cur[-1][3]]
                 ELSE [prev[j][1], prev[j][2], prev[j][3] + 1] END),
        [[0, i::INT, 0]]),
    list_transform(range(0, length({a}) + 1), lambda j: [j::INT, 0, 0]))[-1]"""


def log_pmf(k: str, mean: str) -> str:
    """log P(k; mean) for a Poisson count; a mean of 0 gives 0 or -inf."""
    return (f"(CASE WHEN {mean} = 0 THEN (CASE WHEN {k} = 0 THEN 0.0 ELSE '-inf'::DOUBLE END) "
            f"ELSE {k} * ln({mean}) - {mean} - lgamma({k} + 1) END)")


def _sql_number(r) -> str:
    return r if isinstance(r, str) else repr(float(r))


def likelihood(p: str, rates=(DEFAULT_INS_RATE, DEFAULT_DEL_RATE, DEFAULT_REP_RATE)) -> str:
    """L of a profile list ``p`` under per-label rates (numbers or SQL expressions)."""
    return "exp(" + " + ".join(log_pmf(f"{p}[{i + 1}]", _sql_number(r)) for i, r in enumerate(rates)) + ")"


VALID_FIELDS = """
valid_fields AS (
    SELECT field_pos, lower(field) AS field FROM field_specs
    WHERE field IS NOT NULL AND field <> '' AND extractor = 'totalWeight'
      AND lower(field) NOT IN ('extractedfields', 'image_url')
      AND field_pos = (SELECT min(s2.field_pos) FROM field_specs s2 WHERE lower(s2.field) = lower(field_specs.field))
)"""

def distinct_rows(source: str = "form_rows") -> str:
    return f"""
rows_once AS (SELECT DISTINCT doc_id, field_idx, field_name, field_value FROM {source})"""


DISTINCT_ROWS = distinct_rows()


def label_scores(rates=(DEFAULT_INS_RATE, DEFAULT_DEL_RATE, DEFAULT_REP_RATE)) -> str:
    return f"""
labels_once AS (SELECT DISTINCT lower(coalesce(field_name, '')) AS label FROM rows_once),
profiles AS (SELECT label, field_pos, field, {edit_profile('label', 'field')} AS p
             FROM labels_once CROSS JOIN valid_fields),
scores AS (SELECT label, field_pos, field, p, {likelihood('p', rates)} AS likelihood FROM profiles)"""


CANDIDATES = """
candidates AS (
    SELECT r.doc_id, r.field_idx, r.field_name, r.field_value, s.field_pos, s.field, s.likelihood
    FROM rows_once r JOIN scores s ON lower(coalesce(r.field_name, '')) = s.label),
ranked AS (
    SELECT *, sum(likelihood) OVER (PARTITION BY doc_id, field_pos) AS total,
           row_number() OVER (PARTITION BY doc_id, field_pos ORDER BY likelihood DESC, field_idx) AS pick
    FROM candidates)"""

BAND = """
history AS (SELECT DISTINCT record_id, weight FROM weight_history WHERE weight IS NOT NULL AND NOT isnan(weight)),
band_n AS (SELECT count(*) AS n, CAST(ceil(count(*) / 20.0) AS BIGINT) AS m FROM history),
band_r AS (SELECT weight, row_number() OVER (ORDER BY weight) AS k FROM history),
band AS (SELECT n, (SELECT weight FROM band_r WHERE k = m) AS lower,
                (SELECT weight FROM band_r WHERE k = n - m + 1) AS upper FROM band_n)"""


RESULT_COLUMNS = ("doc_id, field, field_pos, success, error_type, error_description, likelihood, posterior, "
                  "matched_idx, value, extreme_value_check, decimal_place_check")


def extraction(rates=(DEFAULT_INS_RATE, DEFAULT_DEL_RATE, DEFAULT_REP_RATE), prelude: str = "",
               source: str = "form_rows") -> str:
    """The full WITH list for one result per document and field (``results``).

    ``prelude`` adds CTEs ahead of the others (rates computed in SQL, or a
    derived ``source`` of form rows)."""
    t1, t2 = DEFAULT_LIKELIHOOD_THRESHOLD, DEFAULT_POSTERIOR_THRESHOLD
    return f"""WITH {prelude}{VALID_FIELDS.strip()},
{distinct_rows(source).strip()},
{label_scores(rates).strip()},
{CANDIDATES.strip()},
{BAND.strip()},
gated AS (
    SELECT doc_id, field, field_pos, likelihood, field_idx, field_value,
           CASE WHEN likelihood >= {t1} THEN likelihood / total END AS posterior,
           likelihood < {t1} AS absent
    FROM ranked WHERE pick = 1),
named AS (
    SELECT *, absent OR posterior < {t2} AS refused,
           CASE WHEN NOT (absent OR posterior < {t2}) THEN
                nullif(regexp_extract(replace(replace(field_value, ',', ''), ' ', ''), '[0-9]+\\.?[0-9]*'), '')
           END AS number
    FROM gated),
results AS (
    SELECT doc_id, field, field_pos,
           NOT refused AND number IS NOT NULL AS success,
           CASE WHEN refused THEN 'field name' WHEN number IS NULL THEN 'field value' END AS error_type,
           CASE WHEN absent THEN 'No extracted field name with sufficiently high likelihood. Threshold: {t1}. Actual: '
                                 || printf('%.6e', likelihood)
                WHEN refused THEN 'Maximum a posteriori field name does not meet likelihood threshold. Threshold: {t2}. Actual: '
                                 || printf('%.6e', posterior)
                WHEN number IS NULL THEN 'Matched field value does not contain number' END AS error_description,
           likelihood, posterior,
           CASE WHEN NOT refused THEN field_idx END AS matched_idx,
           CASE WHEN NOT refused THEN number END AS value,
           CASE WHEN NOT refused AND number IS NOT NULL THEN
                (SELECT lower IS NULL OR CAST(number AS DOUBLE) BETWEEN lower AND upper FROM band) END
                AS extreme_value_check,
           CASE WHEN NOT refused AND number IS NOT NULL THEN
                strpos(number, '.') = 0 OR number LIKE '%.' OR length(number) - strpos(number, '.') = 3 END
                AS decimal_place_check
    FROM named)"""


def pair_profiles(lower: bool = False) -> str:
    """CTE ``pair_profiles``: labelled pairs with a true label and their profile."""
    o, a = ("lower(field_name)", "lower(actual_field_name)") if lower else ("field_name", "actual_field_name")
    return f"""
pair_profiles AS (
    SELECT pair_id, field_name, actual_field_name, {o} AS observed, {a} AS target,
           {edit_profile(o, a)} AS p
    FROM labelled_pairs WHERE actual_field_name IS NOT NULL)"""


LABEL_USAGE = """
usage AS (SELECT lower(coalesce(field_name, '')) AS label, count(*) AS n_rows, count(DISTINCT doc_id) AS n_docs
          FROM (SELECT DISTINCT doc_id, field_idx, field_name FROM form_rows) GROUP BY 1)"""


# Unicode white space as Python's str.strip() sees it, spelled out for RE2, whose \s is ASCII only.
_SPACE = r"[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def clean_text(x: str) -> str:
    return f"replace(regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g'), chr(10), ' ')"


FLATTENED_REPLIES = f"""
flat_lists AS (
    SELECT doc_id, flatten(list_transform(pages, lambda p: coalesce(p.form_fields, []))) AS fields
    FROM ocr_replies WHERE parse_error IS NULL AND pages IS NOT NULL),
flat_rows AS (
    SELECT doc_id, CAST(field_idx AS INTEGER) AS field_idx, {clean_text("f.name")} AS field_name,
           f.name_confidence AS name_confidence, {clean_text("f.value")} AS field_value,
           f.value_confidence AS value_confidence
    FROM (SELECT doc_id, unnest(fields) AS f, generate_subscripts(fields, 1) - 1 AS field_idx FROM flat_lists))"""
