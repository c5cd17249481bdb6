-- read_ad_spend_csv: reference result in DuckDB SQL over the raw tables.
SELECT * FROM ad_spend
