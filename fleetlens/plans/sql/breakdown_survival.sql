WITH jobs AS (
    SELECT fleet_id, lower(trim(job_type, ' ' || chr(9) || chr(10) || chr(13))) AS kind, opened_at, completed_at
    FROM workshop_jobs
), horizon AS (
    SELECT max(opened_at) AS last_opened FROM workshop_jobs
), starts AS (
    SELECT DISTINCT fleet_id, completed_at AS started FROM jobs
    WHERE fleet_id IS NOT NULL AND kind = 'servis' AND completed_at < (SELECT last_opened FROM horizon)
), ends AS (
    SELECT s.fleet_id, s.started, coalesce(min(j.opened_at), (SELECT last_opened FROM horizon)) AS ended
    FROM starts s LEFT JOIN jobs j ON j.fleet_id = s.fleet_id AND j.kind IN ('servis', 'darurat') AND j.opened_at > s.started
    GROUP BY ALL
), names AS (
    SELECT fleet_id, trim(fleet_type) AS name, count(*) AS n FROM maintenance WHERE trim(fleet_type) <> '' GROUP BY ALL
), models AS (
    SELECT fleet_id, first(name ORDER BY n DESC, name) AS fleet_type FROM names GROUP BY fleet_id
), runs AS (
    SELECT m.fleet_type,
        (epoch_us(ended) - epoch_us(started)) // 86400000000 AS days,
        EXISTS (SELECT 1 FROM jobs j WHERE j.fleet_id = e.fleet_id AND j.kind = 'darurat' AND j.opened_at = e.ended) AS broke
    FROM ends e LEFT JOIN models m USING (fleet_id)
), lengths AS (
    SELECT a.fleet_type, a.days, count(*) FILTER (b.days >= a.days) AS at_risk, count(*) FILTER (b.days = a.days AND b.broke) AS breakdowns
    FROM (SELECT DISTINCT fleet_type, days FROM runs WHERE broke) a
    JOIN runs b ON a.fleet_type IS NOT DISTINCT FROM b.fleet_type
    GROUP BY ALL
)
SELECT fleet_type, days, at_risk, breakdowns,
    product(1 - breakdowns / at_risk) OVER (PARTITION BY fleet_type ORDER BY days) AS survival
FROM lengths
