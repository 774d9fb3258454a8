"""DuckDB cross-checks for :mod:`forecourt.queries.alerting`."""

from forecourt.queries.shared_sql import (
    ALERT_LINE,
    IS_ALERT,
    LEVELS,
    DAILY_CHANGES,
    SNAPSHOT_PAIRS,
    USABLE,
    rounded_change,
)

ALERT_BACKTEST = (
    f"WITH {SNAPSHOT_PAIRS} SELECT *, {ALERT_LINE} AS line FROM pairs WHERE {IS_ALERT}"
)

THRESHOLD_SWEEP = f"""
WITH {SNAPSHOT_PAIRS}, alerts AS (
    SELECT *, count(make) OVER (PARTITION BY threshold_pct, ingest_date) AS on_day
    FROM unnest([1, 2, 5, 10, 15, 20, 30, 50]) thresholds (threshold_pct)
    LEFT JOIN (FROM pairs WHERE NOT isnan(pct_change)) ON abs(pct_change) >= threshold_pct
)
SELECT threshold_pct, count(make) AS n_alerts, count(DISTINCT (make, country)) FILTER (make IS NOT NULL) AS n_groups,
       count(DISTINCT ingest_date) AS n_days, max(on_day) AS max_per_day
FROM alerts
GROUP BY ALL
"""

SLOW_DRIFT_ALERTS = f"""
WITH {DAILY_CHANGES}, bases AS (
    SELECT later.ingest_date, max(earlier.ingest_date) AS base_date
    FROM dates later JOIN dates earlier ON earlier.ingest_date <= later.ingest_date - 30
    GROUP BY ALL
)
SELECT later.ingest_date, later.make, later.country, base_date, base.avg_price AS base_price, later.avg_price
FROM levels later
JOIN bases USING (ingest_date)
JOIN levels base ON base.make = later.make AND base.country = later.country AND base.ingest_date = base_date
WHERE abs({rounded_change("later.avg_price", "base.avg_price")}) >= 10
  AND NOT EXISTS (
      FROM moves
      WHERE {IS_ALERT} AND moves.make = later.make AND moves.country = later.country
        AND moves.ingest_date > base_date AND moves.ingest_date <= later.ingest_date
  )
"""

ALERT_COOLDOWN = f"""
WITH RECURSIVE {DAILY_CHANGES}, alerts AS (
    SELECT * FROM moves WHERE {IS_ALERT}
), sent AS (
    SELECT make, country, min(ingest_date) AS ingest_date FROM alerts GROUP BY make, country
    UNION ALL
    SELECT make, country, min(alerts.ingest_date)
    FROM sent JOIN alerts USING (make, country)
    WHERE alerts.ingest_date >= sent.ingest_date + 7
    GROUP BY make, country
)
SELECT ingest_date, make, country, avg_price, prev_avg_price,
       (SELECT count(*)
        FROM alerts later
        WHERE later.make = sent.make AND later.country = sent.country
          AND later.ingest_date - sent.ingest_date BETWEEN 1 AND 6) AS n_suppressed
FROM sent JOIN alerts USING (make, country, ingest_date)
"""

ALERT_REVERSALS = f"""
WITH {DAILY_CHANGES}, followed AS (
    SELECT ingest_date, make, country, avg_price, prev_avg_price,
           (SELECT min(later.ingest_date)
            FROM levels later
            WHERE later.make = moves.make AND later.country = moves.country
              AND later.ingest_date - moves.ingest_date BETWEEN 1 AND 7
              AND abs(later.avg_price - prev_avg_price) * 50 <= prev_avg_price) AS reverted_on
    FROM moves
    WHERE {IS_ALERT}
)
SELECT *, CASE WHEN reverted_on IS NOT NULL THEN 'reverted'
               WHEN (SELECT max(ingest_date) FROM dates) - ingest_date < 7 THEN 'open'
               ELSE 'held' END AS outcome
FROM followed
"""

ADAPTIVE_BAND_ALERTS = f"""
WITH {LEVELS}, windows AS (
    SELECT *, list(avg_price) OVER (
               PARTITION BY make, country ORDER BY ingest_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
           ) AS recent
    FROM levels
)
SELECT ingest_date, make, country, avg_price, list_avg(recent) AS window_mean, list_stddev_samp(recent) AS window_sd,
       (avg_price - window_mean) / window_sd AS z_score
FROM windows
WHERE len(recent) >= 10 AND list_min(recent) < list_max(recent) AND abs(z_score) >= 4
"""

ALERT_ATTRIBUTION = f"""
WITH {USABLE}, parts AS (
    SELECT uploaded_at::DATE AS upload_date, make, country, upload_id, count(*) AS n, sum(price) AS total
    FROM usable
    GROUP BY ALL
), compared AS (
    SELECT own.upload_date, make, country, own.upload_id, own.n AS n_rows, seen.n, seen.total,
           seen.upload_date < own.upload_date AS is_earlier, seen.upload_id <> own.upload_id AS is_other
    FROM parts own JOIN parts seen USING (make, country)
    WHERE seen.upload_date <= own.upload_date
), means AS (
    SELECT upload_date, make, country, upload_id, n_rows,
           sum(total) FILTER (is_earlier) / sum(n) FILTER (is_earlier) AS prev_avg_price,
           sum(total) / sum(n) AS avg_price,
           sum(total) FILTER (is_earlier OR is_other) / sum(n) FILTER (is_earlier OR is_other) AS avg_without
    FROM compared
    GROUP BY ALL
)
SELECT * FROM means WHERE abs({rounded_change()}) >= 10
"""

MIX_SHIFT_DECOMPOSITION = f"""
WITH {USABLE}, models AS (
    SELECT date_trunc('month', uploaded_at)::DATE AS month_start, make, country, model,
           count(*) AS n, sum(price) AS total
    FROM usable
    GROUP BY ALL
), months AS (
    SELECT *, sum(total) OVER w / sum(n) OVER w AS group_mean
    FROM models
    WINDOW w AS (PARTITION BY month_start, make, country)
)
SELECT later.month_start, make, country, count(*) AS n_models,
       max(later.group_mean / earlier.group_mean) AS total_ratio,
       sum(earlier.n * later.total / later.n) / sum(earlier.total) AS price_ratio,
       total_ratio / price_ratio AS mix_ratio
FROM months later JOIN months earlier USING (make, country, model)
WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
GROUP BY later.month_start, make, country
"""

PRICE_SHIFT_SIGNIFICANCE = f"""
WITH {USABLE}, months AS (
    SELECT date_trunc('month', uploaded_at)::DATE AS month_start, make, country, count(*) AS n,
           avg(price) AS mean, var_samp(price) AS variance, min(price) < max(price) AS varies
    FROM usable
    GROUP BY ALL
)
SELECT later.month_start, make, country, later.n AS n_rows, later.mean AS avg_price,
       earlier.n AS prev_n_rows, earlier.mean AS prev_avg_price,
       sqrt(later.variance / later.n + earlier.variance / earlier.n) AS std_error,
       abs(later.mean - earlier.mean) >= 3 * std_error AS significant
FROM months later JOIN months earlier USING (make, country)
WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH
  AND later.n >= 20 AND earlier.n >= 20 AND (later.varies OR earlier.varies)
"""
