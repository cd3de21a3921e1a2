SELECT part_number, ihs_class, ihs_category, sub_category, manufacturer FROM next_catalog
