"""Column expressions for business rules, dates, strict type parsing and banding."""
