SELECT id, email, gender, extracted_at FROM profile_extracts WHERE gender IN ('Male', 'Female')
