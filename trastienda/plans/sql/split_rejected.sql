SELECT * EXCLUDE (momento, pending, sku_unificado, amount)
FROM {{checked_records}}
WHERE pending AND error IS NOT NULL
