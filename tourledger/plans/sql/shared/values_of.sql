-- The values of a request's parameters of one name.
list_transform(list_filter(parameters, lambda p: p.name = $it), lambda p: p.value)
