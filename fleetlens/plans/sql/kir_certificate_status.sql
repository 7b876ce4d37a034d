-- Certificate (KIR) alert level of each bus from its latest maintenance record.
WITH latest AS (
  SELECT * FROM (
    SELECT m.*, ROW_NUMBER() OVER (PARTITION BY fleet_id ORDER BY date DESC, maintenance_id DESC) AS rn
    FROM maintenance m WHERE fleet_id IS NOT NULL AND date IS NOT NULL)
  WHERE rn = 1)
SELECT fleet_id,
       COALESCE(try_strptime(regexp_replace(kir_expiry_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                try_strptime(regexp_replace(kir_expiry_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y'))::DATE
         AS kir_expiry_date,
       days_to_kir_expiry, kir_status, inspection_result, action_recommendation,
       CASE WHEN lower(kir_status) IS DISTINCT FROM 'aktif' OR days_to_kir_expiry <= 0 THEN 'Expired/Invalid'
            WHEN days_to_kir_expiry <= 30 THEN 'Due <= 30 Days' ELSE 'OK' END AS alert_level,
       'KIR status ' || kir_status || '; expires in ' || days_to_kir_expiry::VARCHAR || ' days' AS alert_detail
FROM latest
