from purser.cli import main

raise SystemExit(main())
