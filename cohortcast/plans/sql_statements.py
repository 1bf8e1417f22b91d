"""SQL statements, for DuckDB, of what the catalog queries return.

Each constant is a plain SQL query over the five tables registered as views
under their own names (``users``, ``payments``, ``forecast_1m``,
``coefficients``, ``user_forecast_3m``), at the catalog's default parameters:
KPI month 2026-06-01, run time 2026-07-01 00:00 UTC, ``min_buyers`` 100,
``max_usd`` 100000, ``stale_hours`` 26 and ``min_rows`` 1. The tests compare
each Spark query with its SQL; nothing in the library executes these.

Coefficients are computed in integer cents: with ``d = rev_3m - rev_1m`` and
``b = rev_1m`` in cents, the coefficient is
``sign(d) * ((20000 * |d| + b) // (2 * b))`` ten-thousandths, which rounds
halves away from zero without any floating point.
"""

KPI = "DATE '2026-06-01'"
COHORT_FROM = "DATE '2026-01-01'"
COHORT_TO = "DATE '2026-03-01'"
NOW = "TIMESTAMP '2026-07-01 00:00:00'"
NOW_UTC = "TIMESTAMP '2026-07-01 00:00:00'"
MIN_BUYERS = 100
MAX_USD = "CAST(100000 AS DECIMAL(38,6))"
STALE_US = 26 * 3_600_000_000
BACKFILL_MONTHS = ("2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01", "2026-05-01",
                   "2026-06-01")
FLOORS = (10, 50, 100, 200, 500)

GROUPING_SETS = """GROUPING SETS ((country, age_group, gender), (country, age_group),
        (country, gender), (country), (age_group, gender), (age_group), (gender), ())"""

# ------------------------------------------------------------------ fragments

TYPED_USERS_CTE = """typed_users AS (
    SELECT user_id, country, age_group, gender,
           CAST(registered_at AS TIMESTAMP) AS registered_at
    FROM users)"""

TYPED_PAYMENTS_CTE = """typed_payments AS (
    SELECT payment_id, user_id, amount, status, CAST(created_at AS TIMESTAMP) AS created_at
    FROM payments)"""

CLEAN_CTE = TYPED_PAYMENTS_CTE + """,
clean_ranked AS (
    SELECT payment_id, user_id, amount, CAST(created_at AS DATE) AS pay_date,
           row_number() OVER (PARTITION BY payment_id
                              ORDER BY CAST(created_at AS DATE) ASC NULLS LAST,
                                       user_id ASC NULLS LAST, amount ASC NULLS LAST) AS rn
    FROM typed_payments WHERE status = 'completed'),
clean AS (SELECT payment_id, user_id, amount, pay_date FROM clean_ranked WHERE rn = 1)"""

REG_CTE = TYPED_USERS_CTE + """,
reg AS (
    SELECT user_id, country, age_group, gender, CAST(registered_at AS DATE) AS reg_date,
           CAST(date_trunc('month', registered_at) AS DATE) AS reg_month
    FROM typed_users)"""

# All cohorts of the months in ``kpi_months(kpi_dt)``, with users and clean payments.
COHORTS_CTE = REG_CTE + ",\n" + CLEAN_CTE + """,
cohort AS (
    SELECT CAST(reg_month + to_months(age) AS DATE) AS kpi_dt, user_id, country, age_group, gender,
           reg_date
    FROM reg, (VALUES (4), (5)) AS ages(age)
    WHERE CAST(reg_month + to_months(age) AS DATE) IN (SELECT kpi_dt FROM kpi_months)),
paid AS (SELECT user_id, pay_date, SUM(amount) AS usd FROM clean GROUP BY ALL),
revenue AS (
    SELECT kpi_dt, user_id, country, age_group, gender,
           CAST(SUM(usd) FILTER (WHERE day <= 30) AS DECIMAL(28,2)) AS rev_1m,
           CAST(SUM(usd) FILTER (WHERE day <= 89) AS DECIMAL(28,2)) AS rev_3m
    FROM (SELECT cohort.*, usd, nullif(greatest(pay_date - reg_date, -1), -1) AS day
          FROM cohort JOIN paid USING (user_id))
    GROUP BY ALL),
buyers AS (SELECT * FROM revenue WHERE rev_1m > 0),
cube AS (
    SELECT kpi_dt, CAST(GROUPING(country, age_group, gender) AS INTEGER) AS grouping_level,
           COALESCE(country, '') AS country, COALESCE(age_group, '') AS age_group,
           COALESCE(gender, '') AS gender, CAST(COUNT(*) AS BIGINT) AS buyers,
           CAST(SUM(rev_1m) AS DECIMAL(38,2)) AS rev_1m_sum,
           CAST(SUM(rev_3m) AS DECIMAL(38,2)) AS rev_3m_sum
    FROM buyers GROUP BY kpi_dt, """ + GROUPING_SETS + """),
cube_all AS (
    SELECT * FROM cube
    UNION ALL
    SELECT m.kpi_dt, 7, '', '', '', CAST(0 AS BIGINT), NULL, NULL FROM kpi_months m
    WHERE NOT EXISTS (SELECT 1 FROM cube c WHERE c.kpi_dt = m.kpi_dt AND c.grouping_level = 7)),
computed AS (
    SELECT kpi_dt, country, age_group, gender,
           CASE WHEN rev_1m_sum IS NULL THEN NULL ELSE CAST(
             CAST(sign(CAST((rev_3m_sum - rev_1m_sum) * 100 AS HUGEINT))
                  * ((20000 * abs(CAST((rev_3m_sum - rev_1m_sum) * 100 AS HUGEINT))
                      + CAST(rev_1m_sum * 100 AS HUGEINT))
                     // (2 * CAST(rev_1m_sum * 100 AS HUGEINT))) AS DECIMAL(18,0))
             * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(12,4)) END AS coeff_1m_to_3m,
           buyers
    FROM cube_all)"""


def _months(*dates) -> str:
    values = ", ".join(f"(DATE '{d}')" for d in dates)
    return f"kpi_months(kpi_dt) AS (SELECT * FROM (VALUES {values}) AS v(kpi_dt))"


ONE_MONTH = _months("2026-06-01")

LATEST_CTE = """latest AS (
    SELECT user_id, forecast_1m_usd, calc_dt FROM (
        SELECT user_id, forecast_1m_usd, calc_dt,
               row_number() OVER (PARTITION BY user_id ORDER BY calc_dt DESC NULLS FIRST,
                                  forecast_1m_usd DESC NULLS LAST) AS rn
        FROM forecast_1m) WHERE rn = 1)"""

BATCH_CTE = REG_CTE + ",\n" + LATEST_CTE + """,
batch AS (
    SELECT l.user_id, l.forecast_1m_usd, l.calc_dt, r.country, r.age_group, r.gender,
           r.reg_month, r.user_id IS NOT NULL AS known
    FROM latest l LEFT JOIN reg r ON r.user_id = l.user_id),
attrs AS (SELECT * FROM batch WHERE known)"""


# The eight keys to look a user up with: which attributes are kept, from all three to none.
LOOKUPS = ", ".join(f"({c}, {a}, {g})" for c in (1, 0) for a in (1, 0) for g in (1, 0))


def _candidates(segments: str, min_buyers: int = MIN_BUYERS) -> str:
    return f"""lookups AS (
    SELECT user_id, forecast_1m_usd, reg_month AS kpi_dt,
           if(c = 1, nullif(country, ''), '') AS country,
           if(a = 1, nullif(age_group, ''), '') AS age_group,
           if(g = 1, nullif(gender, ''), '') AS gender,
           CAST(c + a + g AS INTEGER) AS specificity, CAST(4 * c + 2 * a + g AS INTEGER) AS weight
    FROM attrs, (VALUES {LOOKUPS}) AS kept(c, a, g)),
candidates AS (
    SELECT lookups.*, coeff_1m_to_3m, buyers
    FROM lookups JOIN (SELECT * FROM {segments} WHERE buyers >= {min_buyers}) AS reliable
      USING (kpi_dt, country, age_group, gender)),
best AS (
    SELECT DISTINCT ON (user_id) * FROM candidates
    ORDER BY user_id, specificity DESC, weight DESC, buyers DESC, coeff_1m_to_3m NULLS LAST,
             kpi_dt DESC),
scores AS (
    SELECT user_id, forecast_1m_usd, coeff_1m_to_3m,
           CAST(round(CAST(forecast_1m_usd AS DECIMAL(38,6))
                      * CAST(1 + coeff_1m_to_3m AS DECIMAL(20,4)), 2) AS DECIMAL(18,2))
             AS forecast_3m_usd
    FROM best)"""


def _with(*ctes) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# ------------------------------------------------------------------ inputs

TYPED_USERS = _with(TYPED_USERS_CTE) + "SELECT * FROM typed_users"
TYPED_PAYMENTS = _with(TYPED_PAYMENTS_CTE) + "SELECT * FROM typed_payments"
CLEAN_PAYMENTS = _with(CLEAN_CTE) + "SELECT * FROM clean"

MATURE_COHORT = _with(REG_CTE) + f"""
SELECT {KPI} AS kpi_dt, user_id, country, age_group, gender, reg_date
FROM reg WHERE reg_date >= {COHORT_FROM} AND reg_date < {COHORT_TO}"""

USER_REVENUE_WINDOWS = _with(ONE_MONTH, COHORTS_CTE) + """
SELECT user_id, country, age_group, gender, rev_1m, rev_3m FROM revenue"""

FIRST_MONTH_BUYERS = _with(ONE_MONTH, COHORTS_CTE) + """
SELECT user_id, country, age_group, gender, rev_1m, rev_3m FROM buyers"""

SEGMENT_REVENUE_CUBE = _with(ONE_MONTH, COHORTS_CTE) + """
SELECT kpi_dt, grouping_level, country, age_group, gender, buyers, rev_1m_sum, rev_3m_sum
FROM cube_all"""

COEFFICIENT_REPORT = _with(ONE_MONTH, COHORTS_CTE) + """
SELECT kpi_dt, country, age_group, gender, coeff_1m_to_3m, buyers FROM computed
ORDER BY country, age_group, gender"""

COEFFICIENT_KEY_VIOLATIONS = _with(ONE_MONTH, COHORTS_CTE) + """
SELECT kpi_dt, country, age_group, gender, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM computed GROUP BY kpi_dt, country, age_group, gender HAVING COUNT(*) > 1"""

COHORT_CONVERSION_CUBE = _with(ONE_MONTH, COHORTS_CTE) + """,
members AS (SELECT DISTINCT kpi_dt, user_id, country, age_group, gender FROM cohort),
flagged AS (
    SELECT m.*, b.user_id IS NOT NULL AS is_buyer
    FROM members m LEFT JOIN buyers b
      ON b.user_id = m.user_id AND b.country IS NOT DISTINCT FROM m.country
     AND b.age_group IS NOT DISTINCT FROM m.age_group AND b.gender IS NOT DISTINCT FROM m.gender)
SELECT kpi_dt, CAST(GROUPING(country, age_group, gender) AS INTEGER) AS grouping_level,
       COALESCE(country, '') AS country, COALESCE(age_group, '') AS age_group,
       COALESCE(gender, '') AS gender, CAST(COUNT(*) AS BIGINT) AS members,
       CAST(SUM(CASE WHEN is_buyer THEN 1 ELSE 0 END) AS BIGINT) AS buyers,
       CAST(SUM(CASE WHEN is_buyer THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS conversion
FROM flagged GROUP BY kpi_dt, """ + GROUPING_SETS + """
HAVING COUNT(*) > 0"""

RELIABLE_SEGMENTS = f"SELECT * FROM coefficients WHERE buyers >= {MIN_BUYERS}"

# ------------------------------------------------------------------ scoring

LATEST_FORECAST = _with(LATEST_CTE) + "SELECT * FROM latest"

FORECAST_USER_ATTRIBUTES = _with(BATCH_CTE) + """
SELECT user_id, forecast_1m_usd, calc_dt, country, age_group, gender, reg_month FROM attrs"""

QUALITY_BATCH = _with(BATCH_CTE) + """
SELECT user_id, forecast_1m_usd, calc_dt, country, age_group, gender, reg_month FROM batch"""

SEGMENT_CANDIDATES = _with(BATCH_CTE, _candidates("coefficients")) + """
SELECT user_id, kpi_dt, country, age_group, gender, coeff_1m_to_3m, buyers, specificity, weight
FROM candidates"""

BEST_SEGMENT = _with(BATCH_CTE, _candidates("coefficients")) + """
SELECT user_id, kpi_dt, coeff_1m_to_3m, buyers, specificity, weight FROM best"""

SCORE_FORECASTS = _with(BATCH_CTE, _candidates("coefficients")) + "SELECT * FROM scores"

FORECAST_REPORT = _with(ONE_MONTH, COHORTS_CTE + ",\n" + LATEST_CTE + """,
attrs AS (
    SELECT l.user_id, l.forecast_1m_usd, r.country, r.age_group, r.gender, r.reg_month
    FROM latest l JOIN reg r ON r.user_id = l.user_id WHERE r.reg_month = """ + KPI + ")",
                        _candidates("computed")) + "SELECT * FROM scores ORDER BY user_id"

FORECAST_REPORT_ALL_MONTHS = _with(BATCH_CTE,
                                   """kpi_months AS (
    SELECT DISTINCT reg_month AS kpi_dt FROM attrs WHERE reg_month IS NOT NULL)""",
                                   COHORTS_CTE.replace(REG_CTE + ",\n", "", 1),
                                   _candidates("computed")) + "SELECT * FROM scores"

# ------------------------------------------------------------------ quality gate

SAMPLES = "list_slice(list_sort(list_distinct(list(user_id))), 1, 5)"

GATE_CTES = BATCH_CTE + f""",
coverage AS (
    SELECT kpi_dt, COUNT(*) AS n_rows,
           COUNT(*) FILTER (WHERE country = '' AND age_group = '' AND gender = ''
                            AND buyers >= {MIN_BUYERS}) AS n_fallback
    FROM coefficients GROUP BY kpi_dt),
flagged AS (
    SELECT b.*, c.n_rows, c.n_fallback, strftime(b.reg_month, '%Y-%m-%d') AS month_text
    FROM batch b LEFT JOIN coverage c ON c.kpi_dt = b.reg_month),
bad AS (
    SELECT 'nulls' AS check_name, 'forecast_1m_usd' AS subject, user_id FROM flagged
      WHERE forecast_1m_usd IS NULL
    UNION ALL SELECT 'nulls', 'calc_dt', user_id FROM flagged WHERE calc_dt IS NULL
    UNION ALL SELECT 'nulls', 'country', user_id FROM flagged WHERE country IS NULL
    UNION ALL SELECT 'nulls', 'age_group', user_id FROM flagged WHERE age_group IS NULL
    UNION ALL SELECT 'nulls', 'gender', user_id FROM flagged WHERE gender IS NULL
    UNION ALL SELECT 'nulls', 'reg_month', user_id FROM flagged WHERE reg_month IS NULL
    UNION ALL SELECT 'orphans', '', user_id FROM flagged WHERE reg_month IS NULL
    UNION ALL SELECT 'negative', '', user_id FROM flagged WHERE forecast_1m_usd < 0
    UNION ALL SELECT 'ceiling', '', user_id FROM flagged WHERE forecast_1m_usd > {MAX_USD}
    UNION ALL SELECT 'missing_month', month_text, user_id FROM flagged
      WHERE reg_month IS NOT NULL AND n_rows IS NULL
    UNION ALL SELECT 'missing_fallback', month_text, user_id FROM flagged
      WHERE reg_month IS NOT NULL AND n_rows > 0 AND n_fallback = 0),
row_checks AS (
    SELECT check_name, subject, CAST(COUNT(*) AS BIGINT) AS n_bad, {SAMPLES} AS sample_ids
    FROM bad GROUP BY check_name, subject),
reported AS (
    SELECT check_name, subject, n_bad, sample_ids,
           CASE check_name
             WHEN 'nulls' THEN printf('column %s is empty in %d rows', subject, n_bad)
             WHEN 'orphans' THEN printf('%d rows belong to no registration month', n_bad)
             WHEN 'negative' THEN printf('%d latest forecasts lie below zero', n_bad)
             WHEN 'ceiling' THEN printf('%d latest forecasts lie above the plausible maximum', n_bad)
             WHEN 'missing_month' THEN printf('month %s was never built, but %d rows need it',
                                              subject, n_bad)
             WHEN 'missing_fallback' THEN printf('month %s may leave some of %d rows unscored',
                                                 subject, n_bad)
           END AS message
    FROM row_checks),
summary AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, max(calc_dt) AS newest_calc_dt,
           CAST(COUNT(*) FILTER (WHERE calc_dt IS NULL) AS BIGINT) AS n_null_calc_dt,
           (epoch_us({NOW}) - epoch_us(max(calc_dt))) / 3600000000.0 AS age_hours
    FROM batch),
freshness AS (
    SELECT 'freshness' AS check_name, '' AS subject, CAST(1 AS BIGINT) AS n_bad,
           CAST([] AS VARCHAR[]) AS sample_ids,
           'the model has produced nothing within the allowed hours' AS message
    FROM summary WHERE epoch_us({NOW}) - epoch_us(newest_calc_dt) > {STALE_US}),
batch_size AS (
    SELECT 'batch_size' AS check_name, '' AS subject, n_rows AS n_bad,
           CAST([] AS VARCHAR[]) AS sample_ids,
           printf('%d rows to forecast where %d are expected', n_rows, 1) AS message
    FROM summary WHERE n_rows < 1)"""


def _check(name: str) -> str:
    return _with(GATE_CTES) + f"SELECT * FROM reported WHERE check_name = '{name}'"


CHECK_NULLS = _check("nulls")
CHECK_ORPHANS = _check("orphans")
CHECK_NEGATIVE = _check("negative")
CHECK_CEILING = _check("ceiling")
CHECK_MISSING_MONTH = _check("missing_month")
CHECK_MISSING_FALLBACK = _check("missing_fallback")
CHECK_FRESHNESS = _with(GATE_CTES) + "SELECT * FROM freshness"
CHECK_BATCH_SIZE = _with(GATE_CTES) + "SELECT * FROM batch_size"
BATCH_SUMMARY = _with(GATE_CTES) + "SELECT * FROM summary"

COEFFICIENT_COVERAGE = _with(GATE_CTES) + """
SELECT b.reg_month, CAST(COUNT(*) AS BIGINT) AS n_users,
       CAST(COALESCE(max(c.n_rows), 0) AS BIGINT) AS n_rows,
       COALESCE(max(c.n_fallback), 0) > 0 AS has_fallback
FROM batch b LEFT JOIN coverage c ON c.kpi_dt = b.reg_month
WHERE b.reg_month IS NOT NULL GROUP BY b.reg_month"""

GATE_REPORT_CTE = """gate AS (
    SELECT * FROM batch_size
    UNION ALL
    SELECT * FROM (SELECT * FROM reported UNION ALL SELECT * FROM freshness)
    WHERE (SELECT n_rows FROM summary) >= 1)"""

QUALITY_GATE_REPORT = _with(GATE_CTES, GATE_REPORT_CTE) + "SELECT * FROM gate"

# ------------------------------------------------------------------ jobs

# Stored times are instants; they are returned as UTC wall-clock values.
STORED_COLUMNS = ("user_id, forecast_1m_usd, coeff_1m_to_3m, forecast_3m_usd, "
                  "timezone('UTC', updated_at) AS updated_at")

MERGE_CTE = f"""merged AS (
    SELECT {STORED_COLUMNS} FROM user_forecast_3m
    WHERE user_id NOT IN (SELECT user_id FROM scores)
    UNION ALL
    SELECT user_id, forecast_1m_usd, coeff_1m_to_3m, forecast_3m_usd, {NOW_UTC} AS updated_at
    FROM scores)"""

MERGE_FORECAST_SCORES = (_with(BATCH_CTE, _candidates("coefficients"), MERGE_CTE)
                         + "SELECT * FROM merged")

HOURLY_FORECAST_REFRESH = _with(GATE_CTES, GATE_REPORT_CTE, _candidates("coefficients"),
                                MERGE_CTE) + f"""
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM gate)
UNION ALL
SELECT {STORED_COLUMNS} FROM user_forecast_3m WHERE EXISTS (SELECT 1 FROM gate)"""

HISTORY_COLUMNS = "kpi_dt, country, age_group, gender, coeff_1m_to_3m, buyers"

REPLACE_MONTHS = f"""bad_months AS (
    SELECT DISTINCT kpi_dt FROM (
        SELECT kpi_dt FROM computed GROUP BY kpi_dt, country, age_group, gender
        HAVING COUNT(*) > 1)),
good_months AS (SELECT kpi_dt FROM kpi_months WHERE kpi_dt NOT IN (SELECT kpi_dt FROM bad_months)),
history AS (
    SELECT {HISTORY_COLUMNS} FROM coefficients
    WHERE kpi_dt NOT IN (SELECT kpi_dt FROM good_months)
    UNION ALL
    SELECT {HISTORY_COLUMNS} FROM computed WHERE kpi_dt IN (SELECT kpi_dt FROM good_months))"""

MONTHLY_COEFFICIENT_BUILD = _with(ONE_MONTH, COHORTS_CTE, REPLACE_MONTHS) + "SELECT * FROM history"

COEFFICIENT_BACKFILL = (_with(_months(*BACKFILL_MONTHS), COHORTS_CTE, REPLACE_MONTHS)
                        + "SELECT * FROM history")

EXPORT_COEFFICIENT_CSV = f"SELECT {HISTORY_COLUMNS} FROM coefficients"

# ------------------------------------------------------------------ audits

USER_KEY_VIOLATIONS = """
WITH v AS (
    SELECT user_id, COUNT(*) AS c FROM users
    GROUP BY user_id, country, age_group, gender, registered_at)
SELECT user_id, CAST(SUM(c) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_variants,
       COUNT(*) > 1 AS conflicting
FROM v GROUP BY user_id HAVING SUM(c) > 1"""

PAYMENT_DUPLICATE_AUDIT = """
WITH v AS (
    SELECT payment_id, COUNT(*) AS c FROM payments
    GROUP BY payment_id, user_id, amount, status, created_at),
cv AS (
    SELECT payment_id, user_id, amount, CAST(CAST(created_at AS TIMESTAMP) AS DATE) AS d,
           COUNT(*) AS c
    FROM payments WHERE status = 'completed' GROUP BY ALL),
c AS (SELECT payment_id, SUM(c) AS n_completed, COUNT(*) AS n_cv FROM cv GROUP BY payment_id)
SELECT v.payment_id, CAST(SUM(v.c) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_variants,
       CAST(COALESCE(max(c.n_completed), 0) AS BIGINT) AS n_completed,
       COALESCE(max(c.n_cv), 0) > 1 AS completed_conflict
FROM v LEFT JOIN c ON c.payment_id = v.payment_id
GROUP BY v.payment_id HAVING SUM(v.c) > 1"""

PAYMENT_STATUS_PROFILE = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(DISTINCT payment_id) AS BIGINT) AS n_payment_ids,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount_sum,
       COALESCE(status = 'completed', false) AS counted
FROM payments GROUP BY status"""

ORPHAN_PAYMENTS = _with(CLEAN_CTE) + """
SELECT * FROM clean c
WHERE c.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.user_id)"""

PRE_REGISTRATION_PAYMENTS = _with(REG_CTE, CLEAN_CTE) + """,
first_reg AS (SELECT user_id, min(reg_date) AS reg_date FROM reg
              WHERE reg_date IS NOT NULL GROUP BY user_id)
SELECT c.payment_id, c.user_id, c.amount, c.pay_date, f.reg_date,
       CAST(f.reg_date - c.pay_date AS INTEGER) AS days_before
FROM clean c JOIN first_reg f ON f.user_id = c.user_id
WHERE c.pay_date IS NOT NULL AND c.pay_date < f.reg_date"""

FORECAST_TIE_AUDIT = """
WITH v AS (SELECT user_id, calc_dt, forecast_1m_usd, COUNT(*) AS c FROM forecast_1m
           GROUP BY user_id, calc_dt, forecast_1m_usd)
SELECT user_id, calc_dt, CAST(SUM(c) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_values,
       min(forecast_1m_usd) AS min_usd, max(forecast_1m_usd) AS max_usd
FROM v GROUP BY user_id, calc_dt HAVING COUNT(*) > 1"""

FORECAST_VERSION_STATS = """
WITH v AS (SELECT user_id, forecast_1m_usd, calc_dt, COUNT(*) AS c FROM forecast_1m
           GROUP BY user_id, forecast_1m_usd, calc_dt)
SELECT user_id, CAST(SUM(c) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_distinct,
       CAST(SUM(CASE WHEN calc_dt IS NULL THEN c ELSE 0 END) AS BIGINT) AS n_null_calc_dt,
       min(calc_dt) AS first_calc_dt, max(calc_dt) AS last_calc_dt,
       CAST(SUM(CASE WHEN forecast_1m_usd IS NULL THEN c ELSE 0 END) AS BIGINT) AS n_null_forecast
FROM v GROUP BY user_id"""

SEGMENT_ATTRIBUTE_PROFILE = """
WITH vals AS (
    SELECT 'country' AS attribute, country AS value FROM users
    UNION ALL SELECT 'age_group', age_group FROM users
    UNION ALL SELECT 'gender', gender FROM users),
known AS (
    SELECT 'country' AS attribute, country AS value FROM coefficients
    UNION SELECT 'age_group', age_group FROM coefficients
    UNION SELECT 'gender', gender FROM coefficients)
SELECT v.attribute, v.value, CAST(COUNT(*) AS BIGINT) AS n_rows,
       COALESCE(v.value <> '' AND EXISTS (SELECT 1 FROM known k WHERE k.attribute = v.attribute
                                          AND k.value = v.value), false) AS in_coefficients
FROM vals v GROUP BY v.attribute, v.value"""

COEFFICIENT_MONTH_DRIFT = """
SELECT c.kpi_dt, c.country, c.age_group, c.gender, c.coeff_1m_to_3m, c.buyers,
       p.coeff_1m_to_3m AS prev_coeff, p.buyers AS prev_buyers,
       CAST(c.coeff_1m_to_3m - p.coeff_1m_to_3m AS DECIMAL(13,4)) AS delta
FROM coefficients c LEFT JOIN coefficients p
  ON p.kpi_dt = CAST(c.kpi_dt - INTERVAL 1 MONTH AS DATE) AND p.country = c.country
 AND p.age_group = c.age_group AND p.gender = c.gender"""

COEFFICIENT_RECONCILIATION = _with(ONE_MONTH, COHORTS_CTE) + f""",
stored AS (SELECT * FROM coefficients WHERE kpi_dt = {KPI})
SELECT COALESCE(c.kpi_dt, s.kpi_dt) AS kpi_dt,
       COALESCE(c.country, s.country) AS country, COALESCE(c.age_group, s.age_group) AS age_group,
       COALESCE(c.gender, s.gender) AS gender,
       c.coeff_1m_to_3m AS computed_coeff, s.coeff_1m_to_3m AS stored_coeff,
       c.buyers AS computed_buyers, s.buyers AS stored_buyers,
       CASE WHEN s.kpi_dt IS NULL THEN 'only_computed'
            WHEN c.kpi_dt IS NULL THEN 'only_stored'
            WHEN c.coeff_1m_to_3m IS NOT DISTINCT FROM s.coeff_1m_to_3m
             AND c.buyers IS NOT DISTINCT FROM s.buyers THEN 'match'
            ELSE 'differs' END AS status
FROM computed c FULL JOIN stored s
  ON s.country = c.country AND s.age_group = c.age_group AND s.gender = c.gender"""

SHRINKING_FORECASTS = f"""
SELECT {STORED_COLUMNS} FROM user_forecast_3m WHERE forecast_3m_usd < forecast_1m_usd"""

ABANDONED_FORECAST_ROWS = """
SELECT s.user_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM forecast_1m f WHERE f.user_id = s.user_id)
            THEN 'no_forecast' ELSE 'unknown_user' END AS reason,
       timezone('UTC', s.updated_at) AS updated_at
FROM user_forecast_3m s
WHERE NOT EXISTS (SELECT 1 FROM forecast_1m f WHERE f.user_id = s.user_id)
   OR NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)"""

RANK_OF_WEIGHT = """CAST(CASE weight WHEN 7 THEN 1 WHEN 6 THEN 2 WHEN 5 THEN 3 WHEN 3 THEN 4
                          WHEN 4 THEN 5 WHEN 2 THEN 6 WHEN 1 THEN 7 ELSE 8 END AS INTEGER)"""

FALLBACK_RANK_DISTRIBUTION = _with(BATCH_CTE, _candidates("coefficients")) + f"""
SELECT kpi_dt, {RANK_OF_WEIGHT} AS rank, CAST(COUNT(*) AS BIGINT) AS users
FROM best GROUP BY ALL"""

FORECAST_CHANGE_AUDIT = _with(BATCH_CTE, _candidates("coefficients")) + """
SELECT COALESCE(n.user_id, o.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'new' WHEN n.user_id IS NULL THEN 'kept'
            WHEN n.forecast_1m_usd IS NOT DISTINCT FROM o.forecast_1m_usd
             AND n.coeff_1m_to_3m IS NOT DISTINCT FROM o.coeff_1m_to_3m
             AND n.forecast_3m_usd IS NOT DISTINCT FROM o.forecast_3m_usd THEN 'same'
            ELSE 'changed' END AS change,
       o.forecast_3m_usd AS old_forecast_3m_usd, n.forecast_3m_usd AS new_forecast_3m_usd
FROM scores n FULL JOIN user_forecast_3m o ON o.user_id = n.user_id"""

UNSCORED_USERS = _with(BATCH_CTE, _candidates("coefficients")) + """,
fu AS (SELECT DISTINCT user_id FROM forecast_1m),
per_user AS (SELECT user_id, min(reg_month) AS reg_month FROM reg GROUP BY user_id),
covered AS (SELECT DISTINCT r.user_id FROM reg r JOIN (SELECT DISTINCT kpi_dt FROM coefficients) m
            ON m.kpi_dt = r.reg_month)
SELECT f.user_id,
       CASE WHEN p.user_id IS NULL THEN 'unknown_user'
            WHEN p.reg_month IS NULL THEN 'no_reg_month'
            WHEN c.user_id IS NULL THEN 'no_coefficients'
            ELSE 'no_reliable_segment' END AS reason,
       p.reg_month
FROM fu f LEFT JOIN per_user p ON p.user_id = f.user_id
LEFT JOIN covered c ON c.user_id = f.user_id
WHERE f.user_id NOT IN (SELECT user_id FROM scores)"""

MIN_BUYERS_SENSITIVITY = _with(BATCH_CTE, _candidates("coefficients", min(FLOORS))) + """,
floors(min_buyers) AS (SELECT * FROM (VALUES """ + ", ".join(f"({f})" for f in FLOORS) + """) v(f)),
per_floor AS (
    SELECT * FROM (
        SELECT f.min_buyers, c.user_id, c.weight,
               row_number() OVER (PARTITION BY f.min_buyers, c.user_id
                                  ORDER BY c.specificity DESC, c.weight DESC, c.buyers DESC) AS rn
        FROM candidates c JOIN floors f ON c.buyers >= f.min_buyers) WHERE rn = 1),
ranked AS (
    SELECT CAST(min_buyers AS BIGINT) AS min_buyers, """ + RANK_OF_WEIGHT + """ AS rank,
           CAST(COUNT(*) AS BIGINT) AS users
    FROM per_floor GROUP BY ALL),
unscored AS (
    SELECT CAST(f.min_buyers AS BIGINT) AS min_buyers, 0 AS rank,
           CAST((SELECT COUNT(DISTINCT user_id) FROM forecast_1m)
                - (SELECT COUNT(*) FROM per_floor p WHERE p.min_buyers = f.min_buyers)
                AS BIGINT) AS users
    FROM floors f)
SELECT * FROM ranked UNION ALL SELECT * FROM unscored WHERE users > 0"""

COHORT_REVENUE_CURVE = _with(REG_CTE, CLEAN_CTE) + """,
members AS (SELECT DISTINCT user_id, reg_date, reg_month FROM reg WHERE reg_date IS NOT NULL),
n_members AS (SELECT reg_month, COUNT(*) AS members FROM members GROUP BY reg_month),
grid AS (SELECT reg_month, members, CAST(d.range AS INTEGER) AS day_offset
         FROM n_members, range(0, 90) d),
pays AS (SELECT m.reg_month, m.user_id, p.amount, p.pay_date - m.reg_date AS off
         FROM members m JOIN clean p ON p.user_id = m.user_id
         WHERE p.pay_date - m.reg_date BETWEEN 0 AND 89)
SELECT g.reg_month, g.day_offset, CAST(g.members AS BIGINT) AS members,
       CAST((SELECT COUNT(DISTINCT user_id) FROM pays p WHERE p.reg_month = g.reg_month
             AND p.off <= g.day_offset) AS BIGINT) AS payers_to_date,
       CAST(COALESCE((SELECT SUM(amount) FROM pays p WHERE p.reg_month = g.reg_month
                      AND p.off <= g.day_offset), 0) AS DECIMAL(38,2)) AS revenue_to_date
FROM grid g"""

STREAMING_USER_REVENUE = _with(REG_CTE, CLEAN_CTE) + """
SELECT r.user_id, r.country, r.age_group, r.gender,
       CAST(SUM(CASE WHEN p.pay_date - r.reg_date BETWEEN 0 AND 30 THEN p.amount END)
            AS DECIMAL(28,2)) AS rev_1m,
       CAST(SUM(CASE WHEN p.pay_date - r.reg_date BETWEEN 0 AND 89 THEN p.amount END)
            AS DECIMAL(28,2)) AS rev_3m
FROM reg r JOIN clean p ON p.user_id = r.user_id
WHERE r.reg_date IS NOT NULL
GROUP BY r.user_id, r.country, r.age_group, r.gender"""

FORECAST_BACKTEST = _with(REG_CTE, CLEAN_CTE) + """,
first_reg AS (SELECT user_id, min(reg_date) AS reg_date FROM reg WHERE reg_date IS NOT NULL
              GROUP BY user_id HAVING min(reg_date) <= DATE '2026-04-02'),
per_user AS (
    SELECT s.user_id, f.reg_date, s.forecast_3m_usd,
           COALESCE(SUM(CASE WHEN p.pay_date - f.reg_date BETWEEN 0 AND 89 THEN p.amount END), 0)
             AS actual
    FROM user_forecast_3m s JOIN first_reg f ON f.user_id = s.user_id
    LEFT JOIN clean p ON p.user_id = s.user_id
    WHERE s.forecast_3m_usd IS NOT NULL
    GROUP BY s.user_id, f.reg_date, s.forecast_3m_usd)
SELECT CAST(date_trunc('month', reg_date) AS DATE) AS reg_month, CAST(COUNT(*) AS BIGINT) AS users,
       CAST(SUM(forecast_3m_usd) AS DECIMAL(38,2)) AS forecast_3m_sum,
       CAST(SUM(actual) AS DECIMAL(38,2)) AS actual_3m_sum,
       CASE WHEN SUM(actual) = 0 THEN NULL
            ELSE CAST(SUM(forecast_3m_usd) AS DOUBLE) / CAST(SUM(actual) AS DOUBLE) - 1.0 END AS bias,
       AVG(CAST(abs(forecast_3m_usd - actual) AS DOUBLE)) AS mean_abs_error
FROM per_user GROUP BY ALL"""

COHORT_RETENTION_MATRIX = _with(REG_CTE, CLEAN_CTE) + """,
members AS (SELECT user_id, reg_month, min(reg_date) AS reg_date FROM reg
            WHERE reg_date IS NOT NULL GROUP BY user_id, reg_month),
n_members AS (SELECT reg_month, COUNT(*) AS members FROM members GROUP BY reg_month),
per_user AS (
    SELECT m.reg_month,
           CAST((year(p.pay_date) * 12 + month(p.pay_date))
                - (year(m.reg_month) * 12 + month(m.reg_month)) AS INTEGER) AS month_offset,
           m.user_id, SUM(p.amount) AS revenue
    FROM members m JOIN clean p ON p.user_id = m.user_id
    WHERE p.pay_date IS NOT NULL AND p.pay_date >= m.reg_date
    GROUP BY ALL)
SELECT c.reg_month, c.month_offset, CAST(n.members AS BIGINT) AS members,
       CAST(COUNT(*) AS BIGINT) AS payers, CAST(SUM(c.revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(*) AS DOUBLE) / n.members AS retention
FROM per_user c JOIN n_members n ON n.reg_month = c.reg_month
GROUP BY c.reg_month, c.month_offset, n.members"""

# The catch-up stated as a replay: for every whole hour from 2026-06-01 01:00 to 2026-07-01
# 00:00, each user's latest forecast among rows made before it (or with no time), the gate
# over that batch, and the table after the last passing hour's upsert.
HOURLY_CATCHUP = _with(REG_CTE, """hours AS (
    SELECT range AS h FROM range(TIMESTAMP '2026-06-01 01:00:00',
                                 TIMESTAMP '2026-07-01 01:00:00', INTERVAL 1 HOUR)),
visible AS (
    SELECT h.h, f.user_id, f.forecast_1m_usd, f.calc_dt,
           row_number() OVER (PARTITION BY h.h, f.user_id ORDER BY f.calc_dt DESC NULLS FIRST,
                              f.forecast_1m_usd DESC NULLS LAST) AS rn
    FROM hours h JOIN forecast_1m f ON f.calc_dt IS NULL OR f.calc_dt < h.h),
hour_batch AS (
    SELECT v.h, v.user_id, v.forecast_1m_usd, v.calc_dt, r.country, r.age_group, r.gender,
           r.reg_month, r.user_id IS NOT NULL AS known
    FROM visible v LEFT JOIN reg r ON r.user_id = v.user_id WHERE v.rn = 1)""", f"""coverage AS (
    SELECT kpi_dt, COUNT(*) AS n_rows,
           COUNT(*) FILTER (WHERE country = '' AND age_group = '' AND gender = ''
                            AND buyers >= {MIN_BUYERS}) AS n_fallback
    FROM coefficients GROUP BY kpi_dt),
per_hour AS (
    SELECT h.h, COUNT(b.user_id) AS n,
           COUNT(*) FILTER (WHERE b.user_id IS NOT NULL AND (
               b.forecast_1m_usd IS NULL OR b.calc_dt IS NULL OR b.country IS NULL
               OR b.age_group IS NULL OR b.gender IS NULL OR b.reg_month IS NULL
               OR b.forecast_1m_usd < 0 OR b.forecast_1m_usd > {MAX_USD}
               OR (b.reg_month IS NOT NULL AND (c.n_rows IS NULL OR c.n_fallback = 0)))) AS n_bad,
           max(b.calc_dt) AS newest
    FROM hours h LEFT JOIN hour_batch b ON b.h = h.h
    LEFT JOIN coverage c ON c.kpi_dt = b.reg_month
    GROUP BY h.h),
last_pass AS (
    SELECT max(h) AS h FROM per_hour
    WHERE n >= 1 AND n_bad = 0
      AND NOT (newest IS NOT NULL AND epoch_us(h) - epoch_us(newest) > {STALE_US})),
attrs AS (
    SELECT b.user_id, b.forecast_1m_usd, b.country, b.age_group, b.gender, b.reg_month
    FROM hour_batch b JOIN last_pass p ON b.h = p.h WHERE b.known)""",
                       _candidates("coefficients")) + f"""
SELECT {STORED_COLUMNS} FROM user_forecast_3m
WHERE (SELECT h FROM last_pass) IS NULL OR user_id NOT IN (SELECT user_id FROM scores)
UNION ALL
SELECT s.user_id, s.forecast_1m_usd, s.coeff_1m_to_3m, s.forecast_3m_usd, p.h AS updated_at
FROM scores s JOIN last_pass p ON p.h IS NOT NULL"""

# ------------------------------------------------------------------ on the cleaned tables

VERIFIED_CTE = """users AS (SELECT * FROM verified_users),
forecast_1m AS (SELECT * FROM verified_forecasts)"""

INCREMENTAL_COEFFICIENT_BUILD = _with(VERIFIED_CTE, ONE_MONTH, COHORTS_CTE, REPLACE_MONTHS) \
    + "SELECT * FROM history"

QUALITY_GATE = _with(VERIFIED_CTE, GATE_CTES, GATE_REPORT_CTE) + """
SELECT CAST(COUNT(*) AS BIGINT) AS users_to_forecast FROM batch
HAVING NOT EXISTS (SELECT 1 FROM gate)"""

MONTHLY_ROLLOVER = _with(
    VERIFIED_CTE, ONE_MONTH, COHORTS_CTE, REPLACE_MONTHS,
    "coefficients AS (SELECT * FROM history)", GATE_CTES.replace(REG_CTE + ",\n", "", 1),
    GATE_REPORT_CTE, _candidates("coefficients"), MERGE_CTE) + f"""
SELECT * FROM merged WHERE NOT EXISTS (SELECT 1 FROM gate)
UNION ALL
SELECT {STORED_COLUMNS} FROM user_forecast_3m WHERE EXISTS (SELECT 1 FROM gate)"""

# The gate passes on what this withdrawal leaves.
WITHDRAW_MODEL_RUN = _with(
    """users AS (SELECT * FROM verified_users),
affected AS (
    SELECT user_id FROM verified_forecasts GROUP BY user_id
    HAVING max(calc_dt) >= TIMESTAMP '2026-06-30 00:00:00'
       AND max(calc_dt) < TIMESTAMP '2026-06-30 12:00:00'),
forecast_1m AS (
    SELECT * FROM verified_forecasts
    WHERE calc_dt < TIMESTAMP '2026-06-30 00:00:00' OR calc_dt >= TIMESTAMP '2026-06-30 12:00:00')""",
    BATCH_CTE, _candidates("coefficients")) + f"""
SELECT {STORED_COLUMNS} FROM user_forecast_3m WHERE user_id NOT IN (FROM affected)
UNION ALL
SELECT user_id, forecast_1m_usd, coeff_1m_to_3m, forecast_3m_usd, {NOW_UTC}
FROM scores WHERE user_id IN (FROM affected)"""

COEFFICIENT_RELIABILITY = _with(VERIFIED_CTE, ONE_MONTH, COHORTS_CTE) + """,
keyed AS (
    SELECT b.*, c.* EXCLUDE (country, age_group, gender), c.country AS c, c.age_group AS a,
           c.gender AS g, c.rev_1m_sum AS x, c.rev_3m_sum AS y, c.buyers AS n,
           c.rev_3m_sum::DOUBLE / c.rev_1m_sum::DOUBLE AS r
    FROM buyers b JOIN cube c
      ON (c.grouping_level >= 4 OR c.country = b.country)
     AND (c.grouping_level % 4 >= 2 OR c.age_group = b.age_group)
     AND (c.grouping_level % 2 = 1 OR c.gender = b.gender))
SELECT DATE '2026-06-01' AS kpi_dt, grouping_level, c AS country, a AS age_group, g AS gender,
       CAST(round((y - x) * 10000 / x / 10000, 4) AS DECIMAL(12,4)) AS coeff_1m_to_3m,
       n AS buyers,
       CASE WHEN n > 1 THEN sqrt(n / (n - 1.0) * sum((rev_3m::DOUBLE - r * rev_1m::DOUBLE) ** 2))
                            / x::DOUBLE END AS std_error,
       max(CASE WHEN n > 1 THEN abs((y - rev_3m)::DOUBLE / (x - rev_1m)::DOUBLE - r) END) AS max_shift
FROM keyed GROUP BY grouping_level, c, a, g, x, y, n"""

COEFFICIENT_CHANGE_EXPLAINED = _with(VERIFIED_CTE, _months("2026-04-01", "2026-06-01"),
                                     COHORTS_CTE) + """,
sums AS (
    SELECT kpi_dt, country, age_group, gender, COUNT(*) AS n, sum(rev_1m)::DOUBLE AS x,
           sum(rev_3m)::DOUBLE / sum(rev_1m)::DOUBLE - 1 AS growth
    FROM buyers GROUP BY ALL),
totals AS (
    SELECT kpi_dt, sum(rev_1m)::DOUBLE AS x, sum(rev_3m)::DOUBLE / sum(rev_1m)::DOUBLE - 1 AS growth
    FROM buyers GROUP BY kpi_dt),
old AS (SELECT s.* EXCLUDE x, s.x / t.x AS share, t.growth AS overall
        FROM sums s JOIN totals t USING (kpi_dt) WHERE kpi_dt = DATE '2026-04-01'),
new AS (SELECT s.* EXCLUDE x, s.x / t.x AS share, t.growth AS overall
        FROM sums s JOIN totals t USING (kpi_dt) WHERE kpi_dt = DATE '2026-06-01'),
both_months AS (
    SELECT country, age_group, gender, COALESCE(old.n, 0) AS old_buyers,
           COALESCE(new.n, 0) AS new_buyers, COALESCE(old.share, 0) AS old_share,
           COALESCE(new.share, 0) AS new_share, COALESCE(old.growth, new.growth) AS old_growth,
           COALESCE(new.growth, old.growth) AS new_growth
    FROM old FULL JOIN new USING (country, age_group, gender))
SELECT *, (new_share - old_share) * ((old_growth + new_growth) / 2 -
           (SELECT avg(growth) FROM totals)) AS mix_effect,
       (new_growth - old_growth) * (old_share + new_share) / 2 AS growth_effect
FROM both_months WHERE (SELECT COUNT(*) FROM totals) = 2"""

MODEL_RUN_IMPACT = """
WITH runs AS (
    SELECT user_id, date_trunc('hour', calc_dt) AS run_hour,
           arg_max(forecast_1m_usd, (calc_dt, forecast_1m_usd)) AS v
    FROM verified_forecasts GROUP BY ALL),
steps AS (SELECT *, lag(v) OVER (PARTITION BY user_id ORDER BY run_hour) AS b FROM runs)
SELECT CAST(run_hour AS TIMESTAMP) AS run_hour, COUNT(*) AS users,
       COUNT(*) FILTER (WHERE b IS NULL) AS new_users, COUNT(*) FILTER (WHERE v > b) AS raised,
       COUNT(*) FILTER (WHERE v < b) AS lowered, COUNT(*) FILTER (WHERE v < 0) AS negative,
       CAST(sum(v - COALESCE(b, 0)) AS DECIMAL(38,6)) AS net_change_usd
FROM steps GROUP BY run_hour"""

REVENUE_OUTLOOK = _with("users AS (SELECT * FROM verified_users)", REG_CTE, CLEAN_CTE) + """,
per_user AS (
    SELECT r.reg_month, r.country, f.forecast_3m_usd AS f,
           COALESCE((SELECT sum(amount) FROM clean p WHERE p.user_id = r.user_id
                     AND p.pay_date >= r.reg_date AND p.pay_date < DATE '2026-07-01'), 0) AS e
    FROM reg r LEFT JOIN user_forecast_3m f USING (user_id)
    WHERE DATE '2026-07-01' - r.reg_date BETWEEN 1 AND 89)
SELECT reg_month, country, COUNT(*) AS users, COUNT(*) - COUNT(f) AS unforecast,
       CAST(COALESCE(sum(f), 0) AS DECIMAL(38,2)) AS forecast_usd,
       CAST(COALESCE(sum(e) FILTER (WHERE f IS NOT NULL), 0) AS DECIMAL(38,2)) AS earned_usd,
       CAST(COALESCE(sum(greatest(f - e, 0)) FILTER (WHERE f IS NOT NULL), 0) AS DECIMAL(38,2))
         AS remaining_usd
FROM per_user GROUP BY ALL"""

COHORT_REVENUE_PROJECTION = _with("RECURSIVE users AS (SELECT * FROM verified_users)", REG_CTE,
                                  CLEAN_CTE) + """,
ages AS (
    SELECT reg_month, (DATE '2026-07-01' - last_day(reg_month)) // 30 AS seen
    FROM reg GROUP BY reg_month HAVING seen >= 1),
grid AS (
    SELECT reg_month, seen, unnest(range(1, (SELECT max(seen) FROM ages) + 1)) AS period FROM ages),
totals AS (
    SELECT g.reg_month, g.period, g.period <= g.seen AS observed,
           COALESCE(sum(p.amount) FILTER (WHERE p.pay_date - r.reg_date BETWEEN 0
                                          AND 30 * g.period - 1), 0)::DOUBLE AS usd
    FROM grid g JOIN reg r USING (reg_month) LEFT JOIN clean p ON p.user_id = r.user_id
    GROUP BY ALL),
growth AS (
    SELECT b.period, sum(b.usd) / nullif(sum(a.usd), 0) AS g
    FROM totals a JOIN totals b ON a.reg_month = b.reg_month AND b.period = a.period + 1
    WHERE b.observed GROUP BY b.period),
walk AS (
    SELECT reg_month, period, observed, usd FROM totals WHERE period = 1
    UNION ALL
    SELECT t.reg_month, t.period, t.observed, CASE WHEN t.observed THEN t.usd ELSE w.usd * g.g END
    FROM walk w JOIN totals t ON t.reg_month = w.reg_month AND t.period = w.period + 1
    JOIN growth g ON g.period = t.period)
SELECT reg_month, CAST(period AS INTEGER) AS period, observed, usd AS revenue_usd FROM walk"""

# ------------------------------------------------------------------ accounts and history

CLEAN_USERS = """
WITH cleaned AS (
    SELECT user_id, COALESCE(nullif(upper(trim(country, ' ')), ''), 'UNKNOWN') AS country,
           COALESCE(nullif(upper(trim(age_group, ' ')), ''), 'UNKNOWN') AS age_group,
           COALESCE(nullif(upper(trim(gender, ' ')), ''), 'UNKNOWN') AS gender,
           CAST(registered_at AS TIMESTAMP) AS registered_at
    FROM users WHERE registered_at IS NOT NULL)
SELECT user_id, r.country, r.age_group, r.gender, r.registered_at
FROM (SELECT user_id, min({'registered_at': registered_at, 'country': country,
                           'age_group': age_group, 'gender': gender}) AS r
      FROM cleaned GROUP BY user_id)"""

FORECAST_HISTORY = _with(BATCH_CTE, _candidates("coefficients")) + """
SELECT v.user_id, v.calc_dt AS valid_from, min(later.calc_dt) AS valid_to, v.usd AS forecast_1m_usd,
       s.coeff_1m_to_3m,
       CAST(round(CAST(v.usd AS DECIMAL(38,6)) * CAST(1 + s.coeff_1m_to_3m AS DECIMAL(20,4)), 2)
            AS DECIMAL(18,2)) AS forecast_3m_usd
FROM (SELECT user_id, calc_dt, max(forecast_1m_usd) AS usd FROM forecast_1m
      WHERE calc_dt IS NOT NULL GROUP BY ALL) v
JOIN scores s USING (user_id)
LEFT JOIN forecast_1m later ON later.user_id = v.user_id AND later.calc_dt > v.calc_dt
GROUP BY ALL"""
