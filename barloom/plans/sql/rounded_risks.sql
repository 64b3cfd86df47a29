SELECT batch, ticker, n, round_even(COLUMNS(* EXCLUDE (batch, ticker, n)) * 10000, 0) / 10000
FROM ({{unrounded_risks}})
