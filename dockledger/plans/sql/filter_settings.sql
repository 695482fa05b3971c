SELECT filter_id,
       least(greatest(coalesce(smoothing_months, 3), 1), 6) AS smoothing_months,
       least(greatest(coalesce(on_time_target_pct, 95), 50), 100) / 100 AS on_time_target,
       least(greatest(coalesce(fill_target_pct, 95), 50), 100) / 100 AS fill_target,
       coalesce(clip_rates, true) AS clip_rates
FROM dashboard_filters
