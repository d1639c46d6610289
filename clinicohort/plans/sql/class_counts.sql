-- Hourly rows per label and their share.
SELECT SepsisLabel AS label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM hourly_vitals GROUP BY SepsisLabel
