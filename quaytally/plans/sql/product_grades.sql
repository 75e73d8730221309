-- The nutrient that each rated product feeds, and its usual grade.
SELECT * FROM (VALUES ('SAM', 'N', 0.21), ('UREA', 'N', 0.46),
                      ('MAP', 'P', 0.52), ('NP', 'P', 0.42), ('SSP', 'P', 0.20), ('TSP', 'P', 0.45),
                      ('MOP', 'K', 0.60))
    AS grades (clean_product, nutrient, grade)
