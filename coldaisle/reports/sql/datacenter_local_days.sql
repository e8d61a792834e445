-- Daily datacenter figures on Adelaide's calendar.
WITH days AS (
    SELECT datacenter_id,
           timezone('Australia/Adelaide', timestamp)::DATE AS local_date,
           fsum(power_kw) AS total_power_kw,
           fsum(cooling_kw) AS cooling_kw
    FROM placed_power
    GROUP BY ALL
)
SELECT datacenter_id, local_date,
       timezone('Australia/Adelaide', local_date::TIMESTAMP) AS time_window,
       local_date::TIMESTAMP AS wall_clock,
       total_power_kw,
       total_power_kw - cooling_kw AS it_load_kw,
       cooling_kw,
       1 + cooling_kw / nullif(total_power_kw, 0) AS pue,
       2 - pue AS efficiency
FROM days
