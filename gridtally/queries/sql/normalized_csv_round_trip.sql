SELECT coalesce(COLUMNS(* EXCLUDE row_seq), '') FROM normalized_prices
