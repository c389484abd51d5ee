SELECT *,
       nullif(substr(list_filter(string_split(params, ':'), lambda f: starts_with(f, 'loan='))[1], 6), '')
           AS loan_number
FROM calls
