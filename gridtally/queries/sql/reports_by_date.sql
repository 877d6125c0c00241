SELECT strptime(source_file[14:21], '%Y%m%d')::DATE AS report_date, file_path,
    source_row_number::BIGINT AS source_row_number, market_date, hour_ending, location_id, location_name,
    location_type, locational_marginal_price, energy_component, congestion_component, marginal_loss_component
FROM landed_reports
WHERE source_file IN ('WW_DALMP_ISO_20260317.csv', 'WW_DALMP_ISO_20260318.csv')
