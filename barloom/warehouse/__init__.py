"""Star schema: a price fact table with ticker, date and time dimensions."""
