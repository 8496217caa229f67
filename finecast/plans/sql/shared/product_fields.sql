SELECT * FROM (VALUES ('gtin14', 1, 4.0), ('upc', 2, 2.5), ('case_dims', 3, 2.0), ('case_weight', 4, 1.8))
    AS fields(field, field_no, factor)
