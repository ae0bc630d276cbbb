"""What some jobs of :mod:`telemark.jobs` return, as DuckDB SQL over the stored tables."""

TUMBLING_BATCHES = """
SELECT DISTINCT seq, CAST(floor(epoch_us(arrival_ts) / 30000000) * 30 AS BIGINT) AS batch
FROM report_lines
"""

BATCH_COUNTS = """
SELECT batch, count(*) AS lines FROM (
    SELECT DISTINCT seq, CAST(floor(epoch_us(arrival_ts) / 30000000) * 30 AS BIGINT) AS batch
    FROM report_lines) GROUP BY batch
"""

RUNNING_COUNT = """
SELECT batch, lines, CAST(sum(lines) OVER (ORDER BY batch) AS BIGINT) AS running_lines FROM (
    SELECT batch, count(*) AS lines FROM (
        SELECT DISTINCT seq, CAST(floor(epoch_us(arrival_ts) / 30000000) * 30 AS BIGINT) AS batch
        FROM report_lines) GROUP BY batch)
"""

DUPLICATE_DELIVERIES = """
SELECT seq, count(*) AS copies, any_value(receiver) AS receiver, any_value(arrival_ts) AS arrival_ts
FROM report_lines GROUP BY seq HAVING count(*) > 1
"""

LATE_LINES = """
WITH one AS (SELECT DISTINCT seq, arrival_ts, receiver FROM report_lines),
ahead AS (SELECT *, max(arrival_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM one)
SELECT seq, arrival_ts, receiver, CAST(epoch_us(ahead) - epoch_us(arrival_ts) AS BIGINT) AS late_by_us
FROM ahead WHERE arrival_ts < ahead
"""

COLLECT_DOCUMENTS_INCREMENT = """
SELECT profile_id, setting, count(*) AS changes
FROM (SELECT DISTINCT profile_id, seq, setting, value FROM setting_changes)
GROUP BY profile_id, setting
"""

COLLECT_DOCUMENTS_JOIN = """
SELECT profile_id, setting,
       string_agg(coalesce(CAST(value AS VARCHAR), 'null'), ',' ORDER BY seq) AS history
FROM (SELECT DISTINCT profile_id, seq, setting, value FROM setting_changes)
GROUP BY profile_id, setting
"""

LATEST_SETTINGS = """
SELECT profile_id, setting, value, seq AS changed_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_id, setting ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT profile_id, seq, setting, value FROM setting_changes))
WHERE rn = 1
"""

EXPORT_CSV = "SELECT macAddress, productName, colorName, FirmwareVersion FROM known_devices"

RECEIVER_DELIVERY_GAPS = """
WITH arrivals AS (
    SELECT receiver, arrival_ts AS gap_end,
           lag(arrival_ts) OVER (PARTITION BY receiver ORDER BY arrival_ts) AS gap_start
    FROM report_lines)
SELECT receiver, gap_start, gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
FROM arrivals WHERE epoch_us(gap_end) - epoch_us(gap_start) > 30000000
"""
