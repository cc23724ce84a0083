SELECT DISTINCT * FROM establishment_updates WHERE change_kind = 'D' OR ${establishment_rule}
