-- The number that the text capital_social stands for.
CASE WHEN regexp_full_match(capital_social, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(replace(capital_social, ',', '.') AS DOUBLE))
    THEN try_cast(replace(capital_social, ',', '.') AS DOUBLE) END
