-- Branches with opening hours sorted by weekday.
SELECT id, name, address, phone, email, is_active,
       list_sort(hours) AS hours
FROM branches
