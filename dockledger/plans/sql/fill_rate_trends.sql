SELECT * EXCLUDE (kpi) FROM $filter_trend_lines WHERE kpi = 'fill_rate'
