"""Reference SQL of the jobs, for checking them against an independent engine.

Each constant states in plain SQL (DuckDB dialect) what one job returns, over
the four input tables registered as views named ``screenings``,
``socio_status``, ``invite_calls`` and ``invite_roster``. The tests run the
Spark job and the SQL on the same small tables and compare the rows. The
statements share common table expressions, defined once below.
"""

from __future__ import annotations

# A finite decimal number and a whole number, each with optional surrounding spaces.
_DECIMAL = r"'^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$'"
_WHOLE = r"'^ *[+-]?[0-9]+ *$'"


def _number(text: str) -> str:
    """Truncated integer of a text that reads as a finite decimal number."""
    return (
        f"CASE WHEN regexp_matches({text}, {_DECIMAL}) "
        f"AND isfinite(TRY_CAST(trim({text}) AS DOUBLE)) "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({text}) AS DOUBLE)) AS INTEGER) END"
    )


_YEAR_TEXT = "CASE WHEN length(trace_time) > 5 THEN substr(trace_time, 1, 3) ELSE trace_time END"

_SCREENING_CTES = rf"""
scr AS (
  SELECT person_id, age, address, exam_date, result,
         nullif(regexp_extract(address, '(?s)(?:臺南市|台南市)(.+區)', 1), '') AS district,
         CASE WHEN regexp_matches(substr(exam_date, 1, 3), {_WHOLE})
              THEN TRY_CAST(trim(substr(exam_date, 1, 3)) AS INTEGER) END AS exam_year
  FROM screenings
),
socio_pp AS (
  SELECT person_id, edu, eco FROM (
    SELECT person_id, coalesce(edu, -1) AS edu, coalesce(eco, -1) AS eco,
           row_number() OVER (PARTITION BY person_id
                              ORDER BY coalesce(edu, -1) DESC, coalesce(eco, -1) DESC) AS rn
    FROM socio_status WHERE person_id IS NOT NULL)
  WHERE rn = 1
),
latest AS (
  SELECT person_id, exam_date, district, result FROM (
    SELECT person_id, exam_date, district, coalesce(result, -1) AS result,
           row_number() OVER (PARTITION BY person_id
                              ORDER BY exam_date DESC NULLS LAST, district DESC NULLS LAST,
                                       coalesce(result, -1) DESC) AS rn
    FROM scr WHERE person_id IS NOT NULL)
  WHERE rn = 1
),
per_person AS (
  SELECT person_id, count(*) AS exam_count, max(coalesce(age, -1)) AS age,
         min(exam_year) AS first_exam_year
  FROM scr WHERE person_id IS NOT NULL GROUP BY person_id
),
features AS (
  SELECT p.person_id, p.exam_count, p.age, l.district, l.result AS latest_result,
         p.first_exam_year,
         CASE WHEN coalesce(so.edu, -1) IN (-1, 1, 2, 3, 4, 5, 6, 7) THEN coalesce(so.edu, -1) END AS edu,
         CASE WHEN coalesce(so.eco, -1) IN (-1, 0, 1, 2, 3) THEN coalesce(so.eco, -1) END AS eco,
         l.exam_date AS latest_exam_date
  FROM per_person p JOIN latest l USING (person_id) LEFT JOIN socio_pp so USING (person_id)
),
latest_year AS (SELECT max(exam_year) AS latest_year FROM scr)
"""

_CALL_CTES = rf"""
calls_t AS (
  SELECT person_id, area, invite_items, trace_time, state,
         CASE WHEN state IS NULL OR trim(state) = '' THEN -1 ELSE {_number('state')} END AS st,
         CASE WHEN contains(invite_items, '3') THEN 3 WHEN contains(invite_items, '4') THEN 4 END AS item,
         CASE WHEN {_number(_YEAR_TEXT)} >= 100 THEN {_number(_YEAR_TEXT)} END AS yr,
         (area IS NULL OR trim(area) = '') AS blank_area,
         (person_id IS NULL OR trim(person_id) = '') AS no_person
  FROM invite_calls
),
filled AS (
  SELECT c.*, CASE WHEN c.blank_area THEN d.district ELSE c.area END AS area_filled
  FROM calls_t c
  LEFT JOIN latest d ON c.blank_area AND d.person_id = c.person_id AND d.district IS NOT NULL
),
clean AS (
  SELECT person_id, trace_time, yr AS call_year, st AS state, item AS invite_item, area_filled AS area
  FROM filled
  WHERE NOT no_person AND st IS NOT NULL AND item IS NOT NULL AND yr IS NOT NULL
    AND area_filled IS NOT NULL
),
collapsed_t AS (
  SELECT person_id, call_year, state, invite_item, call_area, area_trace_time FROM (
    SELECT person_id, call_year,
           max(state) OVER w AS state, max(invite_item) OVER w AS invite_item,
           area AS call_area, trace_time AS area_trace_time,
           row_number() OVER (PARTITION BY person_id, call_year
                              ORDER BY trace_time DESC, area DESC) AS rn
    FROM clean WINDOW w AS (PARTITION BY person_id, call_year))
  WHERE rn = 1
),
collapsed AS (SELECT person_id, call_year, state, invite_item, call_area FROM collapsed_t),
span AS (
  SELECT min(y) AS first_year, max(y) AS last_year, max(y) - min(y) + 1 AS span FROM (
    SELECT CASE WHEN regexp_matches(substr(trace_time, 1, 3), {_DECIMAL})
                 AND TRY_CAST(trim(substr(trace_time, 1, 3)) AS DOUBLE) >= 100
                 AND TRY_CAST(trim(substr(trace_time, 1, 3)) AS DOUBLE)
                     = trunc(TRY_CAST(trim(substr(trace_time, 1, 3)) AS DOUBLE))
                 AND isfinite(TRY_CAST(trim(substr(trace_time, 1, 3)) AS DOUBLE))
                THEN TRY_CAST(TRY_CAST(trim(substr(trace_time, 1, 3)) AS DOUBLE) AS INTEGER) END AS y
    FROM invite_calls)
),
recent AS (
  SELECT c.* FROM collapsed c, latest_year, span
  WHERE coalesce(span.span < 4, TRUE) OR c.call_year >= latest_year.latest_year - 3
),
recent_state AS (SELECT person_id, max(state) AS recent_state FROM recent GROUP BY person_id)
"""

_TRAINING_CTES = r"""
person_years AS (
  SELECT c.person_id, c.call_year, c.state, c.invite_item, f.age, f.district, f.exam_count,
         f.latest_result, f.edu, f.eco, c.call_year - f.first_exam_year AS span,
         CAST(floor((c.call_year - f.first_exam_year - 1) / 2.0) AS INTEGER) AS threshold
  FROM collapsed c JOIN features f USING (person_id)
),
training AS (
  SELECT person_id, call_year, age, district, exam_count, latest_result, edu, eco, threshold,
         CASE WHEN state IN (2, 3, 8, 9, 11) THEN 1 ELSE 0 END AS label
  FROM person_years
  WHERE invite_item <> 4 AND district IS NOT NULL AND threshold IS NOT NULL
    AND exam_count < threshold AND state IN (2, 3, 4, 6, 7, 8, 9, 11)
),
vocabulary AS (
  SELECT district, CAST(row_number() OVER (ORDER BY district) AS INTEGER) AS position
  FROM (SELECT DISTINCT district FROM training)
)
"""

_ROUTING_CTES = r"""
roster_persons AS (
  SELECT person_id, bool_or(coalesce(first_flag = 'V', FALSE)) AS first_timer
  FROM invite_roster WHERE person_id IS NOT NULL GROUP BY person_id
),
candidates AS (
  SELECT r.person_id, r.first_timer, coalesce(f.exam_count, 0) AS exam_count, f.age, f.district,
         f.latest_result, f.first_exam_year, f.edu, f.eco,
         ly.latest_year - f.first_exam_year AS span,
         CAST(floor((ly.latest_year - f.first_exam_year - 1) / 2.0) AS INTEGER) AS threshold,
         rs.recent_state, v.district IS NOT NULL AS known
  FROM roster_persons r
  LEFT JOIN features f USING (person_id)
  LEFT JOIN recent_state rs USING (person_id)
  LEFT JOIN vocabulary v ON v.district = f.district
  CROSS JOIN latest_year ly
),
routed AS (
  SELECT *, CASE
      WHEN first_timer THEN 'first_screen'
      WHEN exam_count = 0 OR district IS NULL OR first_exam_year IS NULL THEN 'incomplete'
      WHEN exam_count >= threshold THEN 'regular'
      WHEN recent_state IN (1, 10, 12) THEN 'unreachable'
      WHEN recent_state = 5 THEN 'refused'
      WHEN NOT known THEN 'unseen_district'
      ELSE 'model' END AS reason
  FROM candidates
),
scores AS (
  SELECT person_id,
         (list_sum(list_transform(string_split(person_id, ''), lambda ch: unicode(ch))) % 1000) / 1000.0 AS prob
  FROM routed WHERE reason = 'model'
),
assigned AS (
  SELECT ro.*,
    CASE WHEN ro.person_id IS NULL THEN
           CASE WHEN coalesce(ro.first_flag = 'V', FALSE) THEN 'phone_first' ELSE 'unprocessable' END
         WHEN rt.reason = 'first_screen' THEN 'phone_first'
         WHEN rt.reason IN ('incomplete', 'unseen_district') THEN 'unprocessable'
         WHEN rt.reason IN ('regular', 'refused') THEN 'sms'
         WHEN rt.reason = 'unreachable' THEN 'unreachable'
         WHEN sc.prob > 0.41 THEN 'phone_high'
         ELSE 'phone_low' END AS list,
    CASE WHEN ro.person_id IS NOT NULL AND rt.reason = 'unreachable' THEN rt.recent_state END AS state,
    CASE WHEN ro.person_id IS NULL THEN
           CASE WHEN coalesce(ro.first_flag = 'V', FALSE) THEN 'first_screen' ELSE 'no_person' END
         ELSE rt.reason END AS reason
  FROM invite_roster ro
  LEFT JOIN routed rt ON rt.person_id = ro.person_id
  LEFT JOIN scores sc ON sc.person_id = ro.person_id
)
"""

_ALL = "WITH " + ",".join([_SCREENING_CTES, _CALL_CTES, _TRAINING_CTES, _ROUTING_CTES])
_SCREENING_ONLY = "WITH " + _SCREENING_CTES
_CALLS = "WITH " + ",".join([_SCREENING_CTES, _CALL_CTES])
_TRAINING = "WITH " + ",".join([_SCREENING_CTES, _CALL_CTES, _TRAINING_CTES])

READ_OUTREACH_INPUTS = """
SELECT 'screenings' AS "table", count(*) AS rows FROM screenings
UNION ALL SELECT 'socio_status', count(*) FROM socio_status
UNION ALL SELECT 'invite_calls', count(*) FROM invite_calls
UNION ALL SELECT 'invite_roster', count(*) FROM invite_roster
"""

SOCIO_PER_PERSON = _SCREENING_ONLY + "SELECT person_id, edu, eco FROM socio_pp"

PREPARE_SCREENINGS = _SCREENING_ONLY + """
SELECT s.person_id, coalesce(s.age, -1) AS age, s.district, s.exam_date, s.exam_year,
       coalesce(s.result, -1) AS result,
       CASE WHEN coalesce(so.edu, -1) IN (-1, 1, 2, 3, 4, 5, 6, 7) THEN coalesce(so.edu, -1) END AS edu,
       CASE WHEN coalesce(so.eco, -1) IN (-1, 0, 1, 2, 3) THEN coalesce(so.eco, -1) END AS eco
FROM scr s LEFT JOIN socio_pp so USING (person_id) WHERE s.person_id IS NOT NULL
"""

EXTRACT_DISTRICT = _SCREENING_ONLY + "SELECT person_id, address, district FROM scr"

SCREENING_YEAR = _SCREENING_ONLY + "SELECT person_id, exam_date, exam_year FROM scr"

LATEST_SCREENING_PER_PERSON = _SCREENING_ONLY + "SELECT person_id, exam_date, district, result FROM latest"

PERSON_SCREENING_FEATURES = _SCREENING_ONLY + """
SELECT person_id, exam_count, age, district, latest_result, first_exam_year, edu, eco FROM features
"""

UPSERT_PERSON_SCREENING_FEATURES = _SCREENING_ONLY + """
SELECT person_id, exam_count, age, district, latest_result, first_exam_year, edu, eco,
       latest_exam_date FROM features
"""

QUARANTINE_BAD_SCREENINGS = _SCREENING_ONLY + """
SELECT person_id, age, address, exam_date, result,
       CASE WHEN person_id IS NULL THEN 'no_person' WHEN district IS NULL THEN 'no_district'
            ELSE 'no_year' END AS reason
FROM scr WHERE person_id IS NULL OR district IS NULL OR exam_year IS NULL
"""

CONFLICTING_SCREENING_RESULTS = _SCREENING_ONLY + """
SELECT g.person_id, g.exam_date, g.rows, g.results, k.result AS kept_result FROM (
  SELECT person_id, exam_date, count(*) AS rows, count(DISTINCT coalesce(result, -1)) AS results
  FROM scr WHERE person_id IS NOT NULL AND exam_date IS NOT NULL AND exam_date <> ''
  GROUP BY person_id, exam_date HAVING count(DISTINCT coalesce(result, -1)) >= 2) g
JOIN (
  SELECT person_id, exam_date, coalesce(result, -1) AS result,
         row_number() OVER (PARTITION BY person_id, exam_date
                            ORDER BY district DESC NULLS LAST, coalesce(result, -1) DESC) AS rn
  FROM scr WHERE person_id IS NOT NULL AND exam_date IS NOT NULL AND exam_date <> '') k
ON k.person_id = g.person_id AND k.exam_date = g.exam_date AND k.rn = 1
"""

LATEST_EXAM_YEAR = _SCREENING_ONLY + "SELECT latest_year FROM latest_year"

CLEAN_CALL_STATE = _CALLS + """
SELECT person_id, state AS state_text, st AS state FROM calls_t WHERE st IS NOT NULL
"""

PROGRAMME_CALLS = _CALLS + "SELECT person_id, invite_items, item AS invite_item FROM calls_t WHERE item IS NOT NULL"

CALL_YEARS = _CALLS + "SELECT person_id, trace_time, yr AS call_year FROM calls_t WHERE yr IS NOT NULL"

BACKFILL_CALL_AREA = _CALLS + """
SELECT person_id, trace_time, area_filled AS area, blank_area AS filled
FROM filled WHERE area_filled IS NOT NULL
"""

CLEAN_CALLS = _CALLS + "SELECT person_id, trace_time, call_year, state, invite_item, area FROM clean"

QUARANTINE_BAD_CALLS = _CALLS + """
SELECT person_id, area, invite_items, trace_time, state,
       CASE WHEN no_person THEN 'no_person' WHEN st IS NULL THEN 'bad_state'
            WHEN item IS NULL THEN 'other_programme' WHEN yr IS NULL THEN 'bad_year'
            ELSE 'no_area' END AS reason
FROM filled
WHERE no_person OR st IS NULL OR item IS NULL OR yr IS NULL OR area_filled IS NULL
"""

COLLAPSE_CALLS = _CALLS + "SELECT * FROM collapsed"

UPSERT_CALL_YEARS = _CALLS + "SELECT * FROM collapsed_t"

CALL_YEAR_SPAN = _CALLS + "SELECT first_year, last_year, span FROM span"

RECENT_CALLS = _CALLS + "SELECT person_id, call_year, state, invite_item, call_area FROM recent"

TOP_RECENT_STATE_PER_PERSON = _CALLS + "SELECT person_id, recent_state FROM recent_state"

CALL_OUTCOMES_BY_YEAR = _CALLS + """
SELECT call_year, count(*) AS person_years,
       count(*) FILTER (WHERE state IN (2, 3, 8, 9, 11)) AS willing,
       count(*) FILTER (WHERE state IN (4, 6, 7)) AS not_now,
       count(*) FILTER (WHERE state IN (1, 10, 12)) AS unreachable,
       count(*) FILTER (WHERE state = 5) AS refused,
       count(*) FILTER (WHERE state NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)) AS other
FROM collapsed GROUP BY call_year
"""

SCREENING_ATTENDANCE_BY_YEAR = _SCREENING_ONLY + """
SELECT exam_year, count(*) AS screenings, count(DISTINCT person_id) AS persons,
       count(*) FILTER (WHERE coalesce(result, -1) = 1) AS recalls,
       count(*) FILTER (WHERE coalesce(result, -1) IN (9, -1)) AS unknown_results
FROM scr WHERE person_id IS NOT NULL AND exam_year IS NOT NULL GROUP BY exam_year
"""

PERSON_YEAR_FEATURES = _TRAINING + "SELECT * FROM person_years"

OUTCOME_LABEL = _TRAINING + """
SELECT person_id, call_year, state,
       CASE WHEN state IN (2, 3, 8, 9, 11) THEN 1 WHEN state IN (4, 6, 7) THEN 0 END AS label
FROM person_years
"""

BUILD_TRAINING_SET = _TRAINING + """
SELECT person_id, call_year, age, district, exam_count, latest_result, edu, eco, threshold, label
FROM training
"""

DISTRICT_VOCABULARY = _TRAINING + "SELECT district, position FROM vocabulary"

DISTRICT_WILLING_RATES = _TRAINING + """
SELECT district, count(*) AS person_years, count(*) FILTER (WHERE label = 1) AS willing,
       count(*) FILTER (WHERE label = 1) / count(*) AS willing_share
FROM training GROUP BY district
"""

TRAINING_LABEL_BALANCE = _TRAINING + """
, counts AS (SELECT count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1
             FROM training)
SELECT l.label, CASE WHEN l.label = 0 THEN n0 ELSE n1 END AS rows,
       CASE WHEN n0 + n1 > 0 THEN (CASE WHEN l.label = 0 THEN n0 ELSE n1 END) / (n0 + n1) END AS share,
       CASE WHEN l.label = 1 THEN n1 <= n0 ELSE n0 < n1 END AS minority,
       CASE WHEN l.label = 1 AND n1 <= n0 THEN n0 - n1 WHEN l.label = 0 AND n0 < n1 THEN n1 - n0
            ELSE 0 END AS to_add
FROM (VALUES (0), (1)) l(label), counts
"""

TRAINING_FEATURE_VECTORS = _TRAINING + """
, width AS (SELECT count(*) AS w FROM vocabulary)
SELECT t.person_id, t.call_year, t.label,
       list_concat(
         [CAST(t.age AS DOUBLE), CAST(t.exam_count AS DOUBLE), CAST(t.latest_result AS DOUBLE),
          CAST(t.threshold AS DOUBLE)],
         list_transform(range(1, w + 1), lambda i: CASE WHEN i = v.position THEN 1.0 ELSE 0.0 END),
         list_transform([-1, 1, 2, 3, 4, 5, 6, 7], lambda e: CASE WHEN e = t.edu THEN 1.0 ELSE 0.0 END),
         list_transform([-1, 0, 1, 2, 3], lambda e: CASE WHEN e = t.eco THEN 1.0 ELSE 0.0 END)
       ) AS features
FROM training t LEFT JOIN vocabulary v USING (district) CROSS JOIN width
"""

STRATIFIED_FOLD_SIZES = _TRAINING + """
SELECT label, count(*) AS rows FROM training GROUP BY label
"""

YEARS_SINCE_FIRST_EXAM = _SCREENING_ONLY + """
SELECT f.person_id, f.first_exam_year, ly.latest_year - f.first_exam_year AS span,
       CAST(floor((ly.latest_year - f.first_exam_year - 1) / 2.0) AS INTEGER) AS threshold, f.exam_count
FROM features f CROSS JOIN latest_year ly
"""

CANDIDATE_FEATURES = _ALL + """
SELECT person_id, exam_count, age, district, latest_result, first_exam_year, edu, eco, span,
       threshold, recent_state
FROM candidates WHERE NOT first_timer
"""

ROUTE_ROSTER = _ALL + "SELECT person_id, reason, recent_state FROM routed"

FIRST_SCREEN_ROSTER = _ALL + """
SELECT ro.* FROM invite_roster ro
WHERE ro.person_id IN (SELECT person_id FROM roster_persons WHERE first_timer)
   OR (ro.person_id IS NULL AND coalesce(ro.first_flag = 'V', FALSE))
"""

INCOMPLETE_CANDIDATES = _ALL + """
SELECT person_id, CASE WHEN exam_count = 0 THEN 'no_screening' WHEN district IS NULL THEN 'no_district'
                       ELSE 'no_year' END AS missing
FROM routed WHERE reason = 'incomplete'
"""

ROSTER_REGULAR_ATTENDERS = _ALL + "SELECT person_id, exam_count, threshold FROM routed WHERE reason = 'regular'"

UNREACHABLE_CANDIDATES = _ALL + "SELECT person_id, recent_state FROM routed WHERE reason = 'unreachable'"

REFUSED_CANDIDATES = _ALL + "SELECT person_id, recent_state FROM routed WHERE reason = 'refused'"

UNSEEN_DISTRICT_CANDIDATES = _ALL + "SELECT person_id, district FROM routed WHERE reason = 'unseen_district'"

BAND_SCORES = _ALL + """
SELECT person_id, prob, CASE WHEN prob > 0.41 THEN 'high' ELSE 'low' END AS band FROM scores
"""

BUILD_OUTREACH_LISTS = _ALL + "SELECT * EXCLUDE (reason) FROM assigned"

SMS_LIST = _ALL + "SELECT * EXCLUDE (list, state) FROM assigned WHERE list = 'sms'"

UNPROCESSABLE_LIST = _ALL + "SELECT * EXCLUDE (list, state) FROM assigned WHERE list = 'unprocessable'"

UNREACHABLE_LIST = _ALL + "SELECT * EXCLUDE (list, reason) FROM assigned WHERE list = 'unreachable'"

WRITE_OUTREACH_LISTS = _ALL + """
SELECT l.list, count(a.list) AS rows
FROM (VALUES ('phone_first'), ('unprocessable'), ('sms'), ('unreachable'), ('phone_high'),
             ('phone_low')) l(list)
LEFT JOIN assigned a ON a.list = l.list GROUP BY l.list
"""

OUTREACH_REASON_COUNTS = _ALL + """
, row_reasons AS (
  SELECT CASE WHEN person_id IS NULL THEN
           CASE WHEN reason = 'first_screen' THEN 'first_screen' ELSE 'incomplete' END
         ELSE reason END AS reason
  FROM assigned)
SELECT r.reason,
       (SELECT count(*) FROM routed p WHERE p.reason = r.reason) AS persons,
       (SELECT count(*) FROM row_reasons x WHERE x.reason = r.reason) AS rows
FROM (VALUES ('first_screen'), ('incomplete'), ('regular'), ('unreachable'), ('refused'),
             ('unseen_district'), ('model')) r(reason)
"""

OUTREACH_COUNTS_BY_DISTRICT = _ALL + """
SELECT district, reason, count(*) AS persons FROM routed WHERE reason <> 'first_screen'
GROUP BY district, reason
"""

CALLED_PERSONS_BY_YEAR = _CALLS + """
SELECT call_year, count(DISTINCT person_id) AS persons FROM clean GROUP BY call_year
"""

ROSTER_DUPLICATES = """
SELECT person_id, count(*) AS roster_rows, count(*) FILTER (WHERE first_flag = 'V') AS flagged_rows
FROM invite_roster WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) >= 2
"""

SOCIO_CONFLICTS = _SCREENING_ONLY + """
SELECT s.person_id, s.rows, s.pairs, p.edu, p.eco FROM (
  SELECT person_id, count(*) AS rows,
         count(DISTINCT (coalesce(edu, -1), coalesce(eco, -1))) AS pairs
  FROM socio_status WHERE person_id IS NOT NULL GROUP BY person_id) s
JOIN socio_pp p USING (person_id) WHERE s.pairs >= 2
"""

HOLDOUT_ACCURACY_INPUT = _TRAINING + "SELECT person_id, call_year, label FROM training"

# Minority-label neighbours by brute force over every pair of minority rows.
NEAREST_MINORITY_NEIGHBOURS = _TRAINING + """
, vec AS (
  SELECT t.person_id, t.call_year, t.label,
         list_concat(
           [CAST(t.age AS DOUBLE), CAST(t.exam_count AS DOUBLE), CAST(t.latest_result AS DOUBLE),
            CAST(t.threshold AS DOUBLE)],
           list_transform(range(1, (SELECT count(*) FROM vocabulary) + 1),
                          lambda i: CASE WHEN i = v.position THEN 1.0 ELSE 0.0 END),
           list_transform([-1, 1, 2, 3, 4, 5, 6, 7], lambda e: CASE WHEN e = t.edu THEN 1.0 ELSE 0.0 END),
           list_transform([-1, 0, 1, 2, 3], lambda e: CASE WHEN e = t.eco THEN 1.0 ELSE 0.0 END)) AS f
  FROM training t LEFT JOIN vocabulary v USING (district)
),
minority AS (
  SELECT CASE WHEN count(*) FILTER (WHERE label = 1) <= count(*) FILTER (WHERE label = 0)
              THEN 1 ELSE 0 END AS label FROM training
),
m AS (SELECT vec.* FROM vec JOIN minority USING (label)),
pairs AS (
  SELECT a.person_id, a.call_year, b.person_id AS neighbour_person_id,
         b.call_year AS neighbour_call_year,
         sqrt(list_sum(list_transform(list_zip(a.f, b.f), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS distance
  FROM m a JOIN m b ON NOT (a.person_id = b.person_id AND a.call_year = b.call_year)
)
SELECT person_id, call_year, CAST(rank AS INTEGER) AS rank, neighbour_person_id, neighbour_call_year,
       distance FROM (
  SELECT *, row_number() OVER (PARTITION BY person_id, call_year
                               ORDER BY distance, neighbour_person_id, neighbour_call_year) AS rank
  FROM pairs)
WHERE rank <= 5
"""

_FEATURE_VALUES = """[
    {'feature': 'age', 'value': age::VARCHAR}, {'feature': 'exam_count', 'value': exam_count::VARCHAR},
    {'feature': 'latest_result', 'value': latest_result::VARCHAR}, {'feature': 'threshold', 'value': threshold::VARCHAR},
    {'feature': 'district', 'value': district}, {'feature': 'edu', 'value': edu::VARCHAR},
    {'feature': 'eco', 'value': eco::VARCHAR}]"""

KEPT_MODEL_FIT_TO_ROSTER = _ALL + f""",
sides AS (
    SELECT unnest({_FEATURE_VALUES}) AS f, 1 AS old, 0 AS new FROM training
    UNION ALL
    SELECT unnest({_FEATURE_VALUES}), 0, 1 FROM routed
    WHERE reason IN ('model', 'unseen_district')
),
counts AS (
    SELECT f.feature AS feature, f.value AS value, sum(old) AS n_old, sum(new) AS n_new FROM sides GROUP BY 1, 2
),
shares AS (
    SELECT feature, n_old / sum(n_old) OVER (PARTITION BY feature) AS old,
           n_new / sum(n_new) OVER (PARTITION BY feature) AS new
    FROM counts
)
SELECT feature, sum(abs(old - new)) / 2 AS drift, sum(CASE WHEN old = 0 THEN new ELSE 0 END) AS new_share
FROM shares GROUP BY feature
"""
