SELECT territory_id, territory_name, country_region_code, group_name FROM sales_territory
