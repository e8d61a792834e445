-- The daily series of four datacenters over one week.
SELECT datacenter_id, time_window, total_power_kw, cooling_kw, efficiency
FROM gold_datacenter_efficiency
WHERE datacenter_id IN ('DC-AVR', 'DC-BLQ', 'DC-CYS', 'DC-LOM')
  AND time_window BETWEEN '2025-04-01' AND '2025-04-07'
