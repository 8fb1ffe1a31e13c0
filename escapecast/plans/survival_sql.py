"""DuckDB SQL equivalent of the conversion curves job with default arguments."""

CONVERSION_TIME_CURVES_SQL = """
WITH firsts AS (
    SELECT *, TIMESTAMP '2018-06-04' AS today, ifd_cfd_indic = 1 AND converted_at < today AS has_converted
    FROM defects QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY record_id) = 1
),
counts AS (
    SELECT project, coalesce(severity_code BETWEEN 1 AND 3, false) AS severe,
           greatest(floor((epoch_us(if(has_converted, converted_at, today)) - epoch_us(submitted_at)) / 86400e6),
                    0)::BIGINT AS days,
           count(*) FILTER (has_converted) AS converted, count(*) FILTER (NOT has_converted) AS waiting
    FROM firsts
    WHERE project IS NOT NULL AND submitted_at < today
      AND (ifd_cfd_indic = 1 AND converted_at IS NOT NULL OR ifd_cfd_indic = 0 AND cfd_indic = 0)
    GROUP BY ALL
),
exposed AS (
    SELECT *, (sum(converted + waiting) OVER (PARTITION BY project, severe ORDER BY days DESC))::BIGINT AS at_risk
    FROM counts
)
SELECT project, severe, days, at_risk, converted, waiting,
       1 - product(1 - converted / at_risk) OVER (PARTITION BY project, severe ORDER BY days) AS converted_share
FROM exposed
"""
