SELECT patient_id,
  regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone_digits,
  coalesce(length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 8, false) AS contactable
FROM patients
