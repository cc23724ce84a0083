-- The 27 state codes.
SELECT unnest(string_split(
    'AC AL AP AM BA CE DF ES GO MA MT MS MG PA PB PR PE PI RJ RN RS RO RR SC SP SE TO', ' ')) AS state
