SELECT * FROM ${review_csv_roundtrip}
