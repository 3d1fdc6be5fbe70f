make_timestamp(epoch_us($arg))
