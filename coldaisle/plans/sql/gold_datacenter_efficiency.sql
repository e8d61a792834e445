-- Daily datacenter figures.
WITH days AS (
    SELECT datacenter_id,
           date_trunc('day', timestamp) AS time_window,
           fsum(power_kw) AS total_power_kw,
           fsum(cooling_kw) AS cooling_kw
    FROM placed_power
    GROUP BY ALL
)
SELECT datacenter_id, time_window, total_power_kw,
       total_power_kw - cooling_kw AS it_load_kw,
       cooling_kw,
       1 + cooling_kw / nullif(total_power_kw, 0) AS pue,
       2 - pue AS efficiency
FROM days
