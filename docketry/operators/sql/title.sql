array_to_string(
    list_transform(string_split(lower($text), ' '), lambda word: upper(word[1]) || word[2:]), ' ')
