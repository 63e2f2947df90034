-- The first five staff rows by id, then every column in table order, nulls first.
SELECT row_number() OVER (ORDER BY id NULLS FIRST, age NULLS FIRST, salary NULLS FIRST, department NULLS FIRST,
         status NULLS FIRST, rating NULLS FIRST, experience NULLS FIRST, city NULLS FIRST, gender NULLS FIRST,
         bonus NULLS FIRST, gross_pay NULLS FIRST, commission NULLS FIRST, badge_no NULLS FIRST, remote NULLS FIRST,
         sick_days NULLS FIRST, incidents NULLS FIRST, overtime NULLS FIRST, hired_at NULLS FIRST,
         notes NULLS FIRST)::INTEGER AS rank, *
FROM staff QUALIFY rank <= 5
