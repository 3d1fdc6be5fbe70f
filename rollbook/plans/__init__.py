"""The platform's DataFrame transformations. Jobs supply the inputs and publish the results."""
