SELECT dataset, code, original,
    array_to_string(list_transform(
        regexp_extract_all(original, '[\x00-\x7f]|[\xc2\xc3][\x80-\xbf]'),
        lambda c: if(length(c) = 1, c, chr(unicode(c[1]) % 32 * 64 + unicode(c[2]) % 64))), '') AS repaired
FROM ${folded_names}
WHERE regexp_full_match(original, '([\x00-\x7f]*[\xc2\xc3][\x80-\xbf])+[\x00-\x7f]*')
