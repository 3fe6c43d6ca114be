SELECT DISTINCT building FROM bronze WHERE building IS NOT NULL
