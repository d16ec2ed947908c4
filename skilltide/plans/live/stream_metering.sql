-- Metering live ends where metering all requests at once does.
${metering_run}
