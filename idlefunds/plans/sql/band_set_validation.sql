-- Per band set: coverage of every inactivity value from -1 up, checked day by day.
WITH sets AS (
    SELECT band_set, count(*) AS bands, min(min_days) AS lowest_day,
           bool_or(max_days IS NULL) AS open_ended,
           least(-1, min(min_days)) AS lo, greatest(max(min_days), max(max_days)) AS hi
    FROM inactivity_bands GROUP BY band_set
), days AS (
    SELECT s.band_set, d.day FROM sets s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS day) d
), coverage AS (
    SELECT d.band_set, d.day, count(b.band_label) AS n
    FROM days d LEFT JOIN inactivity_bands b
      ON b.band_set = d.band_set AND d.day >= b.min_days AND (b.max_days IS NULL OR d.day <= b.max_days)
    GROUP BY ALL
)
SELECT s.band_set, s.bands, s.lowest_day, s.open_ended,
       count(*) FILTER (WHERE c.n > 1) AS overlapping_days,
       count(*) FILTER (WHERE c.n = 0 AND c.day >= -1) AS uncovered_days,
       count(*) FILTER (WHERE c.n > 1) = 0 AND count(*) FILTER (WHERE c.n = 0 AND c.day >= -1) = 0
           AND s.lowest_day <= -1 AND s.open_ended AS valid
FROM sets s JOIN coverage c USING (band_set)
GROUP BY s.band_set, s.bands, s.lowest_day, s.open_ended
