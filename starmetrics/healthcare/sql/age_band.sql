coalesce(
    ['Pediatric (<18)', 'Young Adult (18-39)', 'Adult (40-64)'][list_position([age < 18, age < 40, age < 65], true)],
    'Senior (65+)'
)
