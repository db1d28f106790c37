-- The first day of each look-back from three quarter ends, worked out by hand.
FROM (VALUES
    (DATE '2024-06-30', DATE '2024-03-31', DATE '2023-12-31', DATE '2023-10-01', DATE '2023-07-01'),
    (DATE '2024-09-30', DATE '2024-07-01', DATE '2024-03-31', DATE '2023-12-31', DATE '2023-10-01'),
    (DATE '2024-12-31', DATE '2024-10-01', DATE '2024-07-01', DATE '2024-04-01', DATE '2024-01-01'))
    AS quarters (month_end_date, back_3, back_6, back_9, back_12)
