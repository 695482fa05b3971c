SELECT * FROM $kpi_spend_leakage
