-- Profile columns per store and signed whole calendar years from T to the licence end.
SELECT DISTINCT store_id, name, industry_l1, industry_l2, business_loan_flag, staff, profit_grade, delinquency_grade,
  CAST(date_part('year', age(CAST(business_end AS DATE), DATE '2024-09-30')) AS INTEGER) AS years_to_end
FROM stores
